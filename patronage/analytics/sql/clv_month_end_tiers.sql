WITH latest AS (
    SELECT as_of_date, user_id, snapshot_date AS last_order_date, clv_to_date
    FROM past_month_ends JOIN customer_clv_daily ON snapshot_date <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, user_id ORDER BY snapshot_date DESC) = 1
),
cutoffs AS (
    SELECT as_of_date,
        quantile_disc(clv_to_date, 0.2) AS low_cutoff, quantile_disc(clv_to_date, 0.8) AS high_cutoff
    FROM latest
    GROUP BY as_of_date
)
SELECT
    latest.*,
    CASE
        WHEN clv_to_date >= high_cutoff THEN 'High'
        WHEN clv_to_date <= low_cutoff THEN 'Low'
        ELSE 'Medium'
    END AS clv_tier,
    low_cutoff, high_cutoff
FROM latest JOIN cutoffs USING (as_of_date)
