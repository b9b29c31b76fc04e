WITH members AS (
    SELECT
        user_id, is_loyalty,
        (sum(line_revenue) * 1000)::HUGEINT AS spend,
        (any_value(clv_to_date)::DECIMAL(30, 2) * 1000)::HUGEINT AS clv,
        count(DISTINCT order_id) - 1 AS repeats
    FROM silver_order_items JOIN latest_customer_values USING (user_id)
    WHERE is_loyalty IS NOT NULL
    GROUP BY ALL
)
SELECT
    is_loyalty,
    TRY_CAST(round((sum(spend) // count(spend))::DECIMAL(30) * 0.001, 2) AS DECIMAL(10, 2))
        AS avg_spend,
    sum(repeats)::INTEGER AS repeat_orders,
    TRY_CAST(round((sum(clv) // count(clv))::DECIMAL(30) * 0.001, 2) AS DECIMAL(12, 2)) AS avg_clv,
    count(*)::INTEGER AS customer_count
FROM members
GROUP BY is_loyalty
