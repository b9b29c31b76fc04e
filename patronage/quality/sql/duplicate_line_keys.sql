WITH copies AS (
    SELECT
        order_id, lineitem_id, pulled_at,
        struct_pack(
            user_id, restaurant_id, creation_time_utc, item_category, item_price, item_quantity,
            is_loyalty
        ) AS version,
        pulled_at = max(pulled_at) OVER (PARTITION BY order_id, lineitem_id) AS in_last_pull
    FROM order_items
    WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
)
SELECT
    order_id, lineitem_id,
    count(*) AS row_count,
    count(DISTINCT pulled_at) AS pull_count,
    count(DISTINCT version) AS version_count,
    max(pulled_at) AS last_pulled_at,
    count(DISTINCT version) FILTER (in_last_pull) > 1 AS last_pull_conflict
FROM copies
GROUP BY order_id, lineitem_id
HAVING count(*) > 1
