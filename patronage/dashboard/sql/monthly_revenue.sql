SELECT year, month, sum(coalesce(total_revenue, 0)) AS total_revenue
FROM sales_trends_daily
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
