WITH stamps AS (
    SELECT 'order_items' AS table_name, pulled_at FROM order_items
    UNION ALL
    SELECT 'order_item_options', pulled_at FROM order_item_options
    UNION ALL
    SELECT 'date_dim', pulled_at FROM date_dim
)
SELECT
    table_name, pulled_at,
    (row_number() OVER in_order)::INTEGER AS pull_number,
    count(*) AS row_count,
    lag(count(*)) OVER in_order AS previous_row_count,
    pulled_at = max(pulled_at) OVER (PARTITION BY table_name) AS is_latest
FROM stamps
GROUP BY table_name, pulled_at
WINDOW in_order AS (PARTITION BY table_name ORDER BY pulled_at)
