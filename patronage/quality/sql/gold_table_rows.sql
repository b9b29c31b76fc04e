-- Every row of every Gold table, reduced to its key, the width of its text and a control amount.
SELECT
    'customer_clv_daily' AS table_name,
    [user_id, snapshot_date::VARCHAR] AS row_key,
    strlen(user_id) AS widest,
    daily_spend::DECIMAL(38, 2) AS control
FROM customer_clv_daily
UNION ALL
SELECT 'customer_rfm_segments', [user_id], strlen(user_id), monetary FROM customer_rfm_segments
UNION ALL
SELECT 'customer_churn_indicators', [user_id], strlen(user_id), days_since_last_order
FROM customer_churn_indicators
UNION ALL
SELECT
    'sales_trends_daily', [sales_date::VARCHAR, restaurant_id, item_category],
    greatest(strlen(restaurant_id), strlen(item_category), 0), total_revenue
FROM sales_trends_daily
UNION ALL
SELECT 'loyalty_program_comparison', [is_loyalty::VARCHAR], 0, avg_clv
FROM loyalty_program_comparison
UNION ALL
SELECT 'location_performance', [restaurant_id], strlen(restaurant_id), total_revenue
FROM location_performance
UNION ALL
SELECT 'discount_effectiveness', [has_discount::VARCHAR], 0, total_revenue
FROM discount_effectiveness
