WITH outcomes AS (
    SELECT 'order_items' AS table_name, pulled_at, CASE
        WHEN order_id IS NULL OR lineitem_id IS NULL THEN 'missing_key'
        WHEN creation_time_utc IS NULL THEN 'bad_time'
        WHEN row_number() OVER (
            PARTITION BY order_id, lineitem_id, creation_time_utc IS NULL ORDER BY pulled_at DESC
        ) = 1 THEN 'kept'
        ELSE 'superseded'
    END AS outcome
    FROM typed_line_versions
    UNION ALL
    SELECT 'order_item_options', pulled_at, CASE
        WHEN order_id IS NULL OR lineitem_id IS NULL THEN 'missing_key'
        WHEN coalesce(option_quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN row_number() OVER (
            PARTITION BY order_id, lineitem_id, option_group_name, option_name, option_quantity > 0
            ORDER BY pulled_at DESC
        ) = 1 THEN 'kept'
        ELSE 'superseded'
    END
    FROM typed_option_versions
)
SELECT table_name, pulled_at, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
