SELECT unnest([
    'customer_clv_daily', 'customer_rfm_segments', 'customer_churn_indicators',
    'sales_trends_daily', 'loyalty_program_comparison', 'location_performance',
    'discount_effectiveness'
]) AS table_name
