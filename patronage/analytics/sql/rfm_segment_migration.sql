WITH starts AS (
    SELECT user_id, min(order_date) AS first_day
    FROM silver_order_items
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
states AS (
    SELECT
        as_of_date,
        coalesce(segment, if(first_day <= as_of_date, 'Lapsed', 'Not Yet')) AS to_state,
        lag(to_state) OVER (PARTITION BY user_id ORDER BY as_of_date) AS from_state
    FROM starts
    JOIN past_month_ends ON true
    LEFT JOIN rfm_month_end_backfill USING (user_id, as_of_date)
)
SELECT as_of_date, from_state, to_state, count(*) AS customer_count
FROM states
WHERE from_state IS NOT NULL AND to_state <> 'Not Yet'
GROUP BY ALL
