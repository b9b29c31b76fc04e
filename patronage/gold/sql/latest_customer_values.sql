SELECT *
FROM customer_clv_daily
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
