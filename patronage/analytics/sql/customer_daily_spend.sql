SELECT user_id, snapshot_date, daily_spend, daily_order_count FROM customer_clv_daily
