WITH firsts AS (
    SELECT user_id, order_date AS first_day, discount_amount > 0 AS first_discounted
    FROM order_totals
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_time, order_id::BIGINT) = 1
)
SELECT
    date_trunc('month', first_day)::DATE AS cohort_month, first_discounted,
    count(DISTINCT f.user_id) AS customer_count,
    count(DISTINCT o.user_id) AS returned_customers,
    count(o.order_id) AS follow_up_orders,
    coalesce(sum(net_revenue), 0) AS follow_up_revenue
FROM firsts f
LEFT JOIN order_totals o ON o.user_id = f.user_id AND o.order_date - first_day BETWEEN 1 AND 90
WHERE first_day <= '2024-04-01'
GROUP BY ALL
