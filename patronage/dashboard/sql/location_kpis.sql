SELECT
    count(*) AS location_count,
    max(total_revenue) AS top_revenue,
    median(avg_order_value::DECIMAL(11, 3)) AS median_order_value
FROM location_performance
