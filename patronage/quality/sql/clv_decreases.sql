SELECT
    later.user_id, later.snapshot_date,
    earlier.snapshot_date AS previous_date,
    earlier.cumulative_spend AS previous_spend,
    later.cumulative_spend,
    earlier.cumulative_spend - later.cumulative_spend AS decrease
FROM customer_clv_daily later
ASOF JOIN customer_clv_daily earlier
    ON later.user_id = earlier.user_id AND later.snapshot_date > earlier.snapshot_date
WHERE decrease > 0
