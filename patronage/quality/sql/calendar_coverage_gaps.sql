SELECT
    order_date AS sales_date,
    if(date_key IS NULL, 'missing', 'incomplete') AS problem,
    count(*) AS line_count,
    coalesce(sum(line_revenue), 0) AS revenue
FROM silver_order_items LEFT JOIN current_calendar ON order_date = date_key
WHERE year IS NULL OR month IS NULL OR week IS NULL OR is_weekend IS NULL OR is_holiday IS NULL
GROUP BY ALL
