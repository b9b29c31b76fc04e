-- Rows and control totals of Silver and of a warehouse that is loaded from it.
SELECT
    'silver_order_items' AS table_name, count(*) AS row_count,
    coalesce(sum(line_revenue), 0) AS control_total
FROM silver_order_items
UNION ALL
SELECT 'silver_order_item_options', count(*), coalesce(sum(option_price), 0)
FROM silver_order_item_options
UNION ALL
SELECT table_name, count(*) FILTER (widest <= 64), coalesce(sum(control) FILTER (widest <= 64), 0)
FROM gold_table_names LEFT JOIN gold_table_rows USING (table_name)
GROUP BY table_name
