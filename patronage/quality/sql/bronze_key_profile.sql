WITH per_key AS (
    SELECT
        'order_items' AS table_name,
        count(*) AS copies,
        count(DISTINCT (
            user_id, restaurant_id, creation_time_utc, item_category, item_price, item_quantity,
            is_loyalty
        )) AS versions,
        order_id + lineitem_id IS NULL AS has_null
    FROM order_items
    GROUP BY order_id, lineitem_id
    UNION ALL
    SELECT
        'order_item_options', count(*), count(DISTINCT (option_price, option_quantity)),
        order_id + lineitem_id IS NULL OR option_group_name || option_name IS NULL
    FROM order_item_options
    GROUP BY order_id, lineitem_id, option_group_name, option_name
    UNION ALL
    SELECT
        'date_dim', count(*), count(DISTINCT (year, month, week, is_weekend, is_holiday)),
        date_key IS NULL
    FROM date_dim
    GROUP BY date_key
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows
FROM (VALUES ('order_items'), ('order_item_options'), ('date_dim')) names (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
