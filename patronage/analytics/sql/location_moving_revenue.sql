WITH sold AS (
    SELECT restaurant_id, order_date, sum(line_revenue) AS amount
    FROM silver_order_items
    WHERE restaurant_id IS NOT NULL
    GROUP BY ALL
),
every_day AS (
    SELECT
        restaurant_id,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sold
    GROUP BY restaurant_id
)
SELECT
    d.restaurant_id, sales_date,
    coalesce(sum(amount) FILTER (order_date = sales_date), 0) AS revenue,
    coalesce(sum(amount) FILTER (sales_date - order_date < 7), 0) AS revenue_7d,
    coalesce(sum(amount), 0) AS revenue_28d
FROM every_day d
LEFT JOIN sold s ON s.restaurant_id = d.restaurant_id AND sales_date - order_date BETWEEN 0 AND 27
GROUP BY d.restaurant_id, sales_date
