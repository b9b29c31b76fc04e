SELECT
    order_date AS sales_date, restaurant_id, item_category,
    TRY_CAST(sum(line_revenue) AS DECIMAL(12, 2)) AS total_revenue,
    count(DISTINCT order_id)::INTEGER AS order_count,
    year, month, week, is_weekend, is_holiday
FROM silver_order_items LEFT JOIN current_calendar ON order_date = date_key
GROUP BY ALL
