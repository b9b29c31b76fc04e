WITH active_days AS (
    SELECT
        user_id,
        (SELECT as_of FROM reporting_date) - order_date AS age,
        order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap,
        (coalesce(sum(line_revenue), 0) * 100)::HUGEINT AS cents
    FROM silver_order_items
    WHERE user_id IS NOT NULL
    GROUP BY user_id, order_date
),
measures AS (
    SELECT
        user_id,
        min(age) AS inactive,
        sum(gap) * 1000 // count(gap) AS gap_thousandths,
        sum(if(age <= 30, cents, 0)) AS recent,
        sum(if(age BETWEEN 31 AND 60, cents, 0)) AS earlier
    FROM active_days
    GROUP BY user_id
)
SELECT
    user_id,
    inactive::INTEGER AS days_since_last_order,
    TRY_CAST(round(gap_thousandths::DECIMAL(30) * 0.001, 2) AS DECIMAL(8, 2))
        AS avg_inter_order_gap_days,
    CASE WHEN earlier > 0 THEN TRY_CAST(
        round(((recent - earlier) * 100000 // earlier)::DECIMAL(30) * 0.001, 2) AS DECIMAL(8, 2)
    ) END AS spend_change_pct,
    inactive > 45 AS is_at_risk
FROM measures
