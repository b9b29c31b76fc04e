WITH source_options AS (SELECT *, '' AS pulled_at FROM source_order_item_options),
candidates AS (
    SELECT *, true AS is_new FROM {silver_order_item_options: order_item_options=source_options}
    UNION ALL
    SELECT *, false FROM silver_order_item_options
)
SELECT
    order_id, lineitem_id, option_group_name, option_name,
    last(option_price ORDER BY is_new) AS option_price,
    last(option_quantity ORDER BY is_new) AS option_quantity,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN count(DISTINCT (option_price, option_quantity)) > 1 THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM candidates
GROUP BY ALL
