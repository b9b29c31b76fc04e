WITH all_lines AS (SELECT * FROM order_items UNION ALL SELECT * FROM extract_order_items),
all_options AS (
    SELECT * FROM order_item_options
    UNION ALL
    SELECT *, '20240715T030000' FROM source_order_item_options
),
all_dates AS (SELECT * FROM date_dim UNION ALL SELECT *, '20240715T030000' FROM source_date_dim),
tonight AS (SELECT DATE '2024-07-14' AS as_of)
SELECT table_name, count(row_key) AS row_count, coalesce(sum(control), 0) AS control_total
FROM gold_table_names
LEFT JOIN (
    SELECT *
    FROM {gold_table_rows:
        order_items=all_lines, order_item_options=all_options, date_dim=all_dates,
        reporting_date=tonight}
    WHERE widest <= 64
) USING (table_name)
GROUP BY table_name
