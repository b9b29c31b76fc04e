WITH sizes (table_name, archived, first_pull, second_pull, watermark) AS (
    SELECT
        'order_items', count(*), (SELECT count(*) FROM extract_order_items), 0,
        greatest((SELECT mark FROM stored_line_mark), (SELECT max(read_time) FROM timed_source_lines))
    FROM order_items
    UNION ALL
    SELECT 'order_item_options', (SELECT count(*) FROM order_item_options), count(*), count(*), NULL
    FROM source_order_item_options
    UNION ALL
    SELECT 'date_dim', (SELECT count(*) FROM date_dim), count(*), count(*), NULL
    FROM source_date_dim
)
SELECT
    '20240715T030000' AS pulled_at, table_name, first_pull AS rows_pulled,
    archived + first_pull AS bronze_rows, watermark
FROM sizes
UNION ALL
SELECT '20240716T030000', table_name, second_pull, archived + first_pull + second_pull, watermark
FROM sizes
