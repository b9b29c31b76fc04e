WITH chosen AS (
    SELECT user_id, (row_number() OVER (ORDER BY clv_to_date DESC, user_id))::INTEGER AS value_rank
    FROM latest_customer_values
    WHERE clv_to_date IS NOT NULL
    QUALIFY value_rank <= 100
)
SELECT user_id, snapshot_date, value_rank, daily_spend, clv_to_date, order_count_to_date
FROM customer_clv_daily JOIN chosen USING (user_id)
WHERE snapshot_date BETWEEN '2024-01-01' AND '2024-06-30'
