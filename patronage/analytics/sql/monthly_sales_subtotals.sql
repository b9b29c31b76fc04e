WITH repeated AS (
    SELECT *, unnest(['restaurant_category', 'restaurant', 'category', 'chain']) AS level
    FROM silver_order_items
)
SELECT
    level,
    date_trunc('month', order_date)::DATE AS month_start,
    CASE WHEN level LIKE 'restaurant%' THEN restaurant_id END AS restaurant_id,
    CASE WHEN level LIKE '%category' THEN item_category END AS item_category,
    coalesce(sum(line_revenue), 0) AS revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count
FROM repeated
GROUP BY ALL
