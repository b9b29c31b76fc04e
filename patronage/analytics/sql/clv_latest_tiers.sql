WITH sorted AS (
    SELECT list(clv_to_date ORDER BY clv_to_date) AS amounts, count(*) AS n
    FROM latest_customer_values
    WHERE clv_to_date IS NOT NULL
)
SELECT
    user_id, snapshot_date, clv_to_date,
    CASE
        WHEN clv_to_date >= high_cutoff THEN 'High'
        WHEN clv_to_date <= low_cutoff THEN 'Low'
        ELSE 'Medium'
    END AS clv_tier,
    low_cutoff, high_cutoff
FROM latest_customer_values, (
    SELECT amounts[(n + 4) // 5] AS low_cutoff, amounts[(4 * n + 4) // 5] AS high_cutoff FROM sorted
)
