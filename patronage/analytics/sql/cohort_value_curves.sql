WITH visits AS (
    SELECT
        *, date_trunc('month', min(snapshot_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM customer_clv_daily
    WHERE snapshot_date <= '2024-06-30'
),
grid AS (
    SELECT
        cohort_month,
        count(DISTINCT user_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, DATE '2024-06-30') + 1)) AS step
    FROM visits
    GROUP BY cohort_month
)
SELECT
    g.cohort_month,
    step::INTEGER AS month_offset,
    cohort_size,
    count(DISTINCT user_id) AS active_customers,
    coalesce(sum(daily_spend), 0) AS spend,
    round((
        (sum(spend) OVER (PARTITION BY g.cohort_month ORDER BY step) * 1000)::HUGEINT // cohort_size
    )::DECIMAL(30) * 0.001, 2)::DECIMAL(18, 2) AS value_per_customer
FROM grid g
LEFT JOIN visits v
    ON v.cohort_month = g.cohort_month AND date_diff('month', v.cohort_month, snapshot_date) = step
GROUP BY g.cohort_month, step, cohort_size
