SELECT
    if(is_weekend, 'Weekend', 'Weekday') AS day_type,
    avg(total_revenue)::DOUBLE AS avg_row_revenue,
    count(DISTINCT sales_date) AS day_count,
    sum(coalesce(total_revenue, 0))::DOUBLE / day_count AS avg_day_revenue
FROM sales_trends_daily
WHERE is_weekend IS NOT NULL
GROUP BY is_weekend
