WITH merged_lines AS (SELECT * FROM silver_items_upsert),
merged_options AS (SELECT * FROM silver_options_upsert),
rebuilt AS (
    SELECT *
    FROM {customer_clv_daily: silver_order_items=merged_lines, silver_order_item_options=merged_options}
)
SELECT
    user_id, snapshot_date,
    CASE
        WHEN b.user_id IS NULL THEN 'inserted'
        WHEN a.user_id IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change,
    a.daily_spend, a.cumulative_spend, a.order_count_to_date, a.days_since_first_order
FROM customer_clv_daily b FULL JOIN rebuilt a USING (user_id, snapshot_date)
WHERE (a.daily_spend, a.cumulative_spend, a.order_count_to_date, a.days_since_first_order)
    IS DISTINCT FROM
    (b.daily_spend, b.cumulative_spend, b.order_count_to_date, b.days_since_first_order)
