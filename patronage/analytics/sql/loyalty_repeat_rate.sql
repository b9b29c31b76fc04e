WITH members AS (
    SELECT is_loyalty, count(DISTINCT order_id) > 1 AS repeats
    FROM silver_order_items
    WHERE user_id IS NOT NULL AND is_loyalty IS NOT NULL
    GROUP BY user_id, is_loyalty
)
SELECT
    is_loyalty,
    count(*) AS customer_count,
    count(*) FILTER (repeats) AS repeat_customers,
    avg(repeats::INTEGER) AS repeat_rate
FROM members
GROUP BY is_loyalty
