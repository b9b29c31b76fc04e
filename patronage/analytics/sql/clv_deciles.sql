WITH placed AS (
    SELECT
        clv_to_date,
        10 * (row_number() OVER (ORDER BY clv_to_date DESC) - 1) // count(*) OVER () + 1 AS tenth
    FROM latest_customer_values
    WHERE clv_to_date IS NOT NULL
)
SELECT
    tenth::INTEGER AS decile,
    count(*) AS customer_count,
    min(clv_to_date) AS min_clv,
    max(clv_to_date) AS max_clv,
    sum(clv_to_date) AS total_clv,
    (sum(total_clv) OVER (ORDER BY tenth))::DOUBLE / nullif(sum(total_clv) OVER (), 0)
        AS cumulative_share
FROM placed
GROUP BY tenth
