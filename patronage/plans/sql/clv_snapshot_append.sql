SELECT * FROM clv_daily_dense WHERE snapshot_date >= '2024-06-24'
