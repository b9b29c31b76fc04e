WITH measures AS (
    SELECT
        restaurant_id,
        TRY_CAST(sum(line_revenue) AS DECIMAL(12, 2)) AS total_revenue,
        (sum(line_revenue) * 1000)::HUGEINT // count(DISTINCT order_id) AS ticket,
        count(DISTINCT order_id) * 1000 // count(DISTINCT order_date) AS traffic
    FROM silver_order_items
    WHERE restaurant_id IS NOT NULL
    GROUP BY restaurant_id
)
SELECT
    restaurant_id, total_revenue,
    TRY_CAST(round(ticket::DECIMAL(30) * 0.001, 2) AS DECIMAL(10, 2)) AS avg_order_value,
    TRY_CAST(round(traffic::DECIMAL(30) * 0.001, 2) AS DECIMAL(10, 2)) AS orders_per_day,
    (dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INTEGER AS revenue_rank
FROM measures
