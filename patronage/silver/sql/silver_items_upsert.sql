WITH source_lines AS (SELECT *, '' AS pulled_at FROM source_order_items),
batch AS (SELECT * FROM {silver_order_items: order_items=source_lines})
SELECT
    b.*,
    CASE
        WHEN s.order_id IS NULL THEN 'inserted'
        WHEN b IS DISTINCT FROM s THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM batch b LEFT JOIN silver_order_items s USING (order_id, lineitem_id)
UNION ALL
SELECT *, 'unchanged' FROM silver_order_items ANTI JOIN batch USING (order_id, lineitem_id)
