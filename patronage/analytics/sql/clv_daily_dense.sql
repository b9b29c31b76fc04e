WITH starts AS (SELECT user_id, min(snapshot_date) AS first_day FROM customer_clv_daily GROUP BY ALL),
ages AS (SELECT *, unnest(range(DATE '2024-06-30' - first_day + 1))::INTEGER AS age FROM starts),
every_day AS (SELECT user_id, age, first_day + age AS calendar_day FROM ages)
SELECT
    d.user_id,
    calendar_day AS snapshot_date,
    CASE WHEN calendar_day = v.snapshot_date THEN daily_spend ELSE 0 END AS daily_spend,
    clv_to_date, order_count_to_date,
    age AS days_since_first_order
FROM every_day d
ASOF JOIN customer_clv_daily v ON d.user_id = v.user_id AND calendar_day >= v.snapshot_date
