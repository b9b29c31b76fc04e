WITH sold AS (
    SELECT
        sum(line_revenue) AS revenue,
        order_id IN (SELECT order_id FROM silver_order_item_options WHERE option_price < 0)
            AS has_discount
    FROM silver_order_items
    GROUP BY order_id
)
SELECT
    has_discount,
    count(*)::INTEGER AS order_count,
    TRY_CAST(
        round(((sum(revenue) * 1000)::HUGEINT // count(revenue))::DECIMAL(30) * 0.001, 2)
        AS DECIMAL(10, 2)
    ) AS avg_order_revenue,
    TRY_CAST(sum(revenue) AS DECIMAL(14, 2)) AS total_revenue
FROM sold
GROUP BY has_discount
