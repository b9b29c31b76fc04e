WITH chosen AS (
    SELECT * FROM sales_trends_daily WHERE item_category IN ('Bowls', 'Salads', 'Drinks')
),
written(dataset, row_count, summed) AS (
    SELECT 'segment_kpis', count(*), sum(vip_count)::DECIMAL(38, 2) FROM segment_kpis
    UNION ALL SELECT 'segment_counts', count(*), sum(customer_count)::BIGINT FROM segment_counts
    UNION ALL SELECT 'rfm_points', count(*), sum(monetary) FROM rfm_points
    UNION ALL SELECT 'churn_kpis', count(*), sum(at_risk_count)::BIGINT FROM churn_kpis
    UNION ALL
    SELECT 'inactivity_histogram', count(*), sum(customer_count)::BIGINT FROM inactivity_histogram
    UNION ALL
    SELECT 'at_risk_customers', count(*), sum(days_since_last_order)::BIGINT FROM at_risk_customers
    UNION ALL SELECT 'sales_categories', count(*), sum("position")::BIGINT FROM sales_categories
    UNION ALL
    SELECT 'daily_revenue', count(*), sum(total_revenue)
    FROM {daily_revenue: sales_trends_daily=chosen}
    UNION ALL
    SELECT 'monthly_revenue', count(*), sum(total_revenue)
    FROM {monthly_revenue: sales_trends_daily=chosen}
    UNION ALL
    SELECT 'weekend_comparison', count(*), sum(day_count)::BIGINT
    FROM {weekend_comparison: sales_trends_daily=chosen}
    UNION ALL SELECT 'loyalty_view', count(*), sum(avg_clv) FROM loyalty_view
    UNION ALL SELECT 'location_kpis', count(*), sum(top_revenue) FROM location_kpis
    UNION ALL SELECT 'top_locations', count(*), sum(total_revenue) FROM top_locations
    UNION ALL SELECT 'traffic_vs_ticket', count(*), sum(orders_per_day) FROM traffic_vs_ticket
    UNION ALL SELECT 'discount_view', count(*), sum(total_revenue) FROM discount_view
)
SELECT dataset, row_count, coalesce(summed, 0) AS control_total FROM written
