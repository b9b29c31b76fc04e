WITH gaps AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM silver_order_items
    WHERE user_id IS NOT NULL
    GROUP BY user_id, order_date
)
SELECT
    month_start,
    count(*) AS gap_count,
    avg(gap) AS avg_gap_days,
    median(gap) AS median_gap_days,
    count(*) FILTER (gap > 45) AS long_gap_count
FROM gaps
WHERE gap IS NOT NULL
GROUP BY month_start
