SELECT
    sales_date - (isodow(sales_date) - 1)::INTEGER AS week_start, restaurant_id, item_category,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    count(DISTINCT sales_date)::INTEGER AS active_days
FROM sales_trends_daily
GROUP BY ALL
