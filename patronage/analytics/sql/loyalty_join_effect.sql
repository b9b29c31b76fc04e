WITH joiners AS (
    SELECT user_id, min(order_date) FILTER (is_loyalty) AS joined
    FROM silver_order_items
    GROUP BY user_id
    HAVING min(order_date) < joined AND joined <= '2024-04-01'
),
around AS (
    SELECT
        *,
        joined - order_date BETWEEN 1 AND 90 AS is_before,
        order_date - joined BETWEEN 1 AND 90 AS is_after
    FROM joiners JOIN silver_order_items USING (user_id)
)
SELECT
    date_trunc('month', joined)::DATE AS join_month,
    count(DISTINCT user_id) AS customer_count,
    count(DISTINCT (user_id, order_id)) FILTER (is_before) AS orders_before,
    count(DISTINCT (user_id, order_id)) FILTER (is_after) AS orders_after,
    coalesce(sum(line_revenue) FILTER (is_before), 0) AS spend_before,
    coalesce(sum(line_revenue) FILTER (is_after), 0) AS spend_after
FROM around
GROUP BY join_month
