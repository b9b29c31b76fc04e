SELECT * EXCLUDE (pulled_at)
FROM typed_option_versions
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL AND option_quantity > 0
QUALIFY row_number() OVER (
    PARTITION BY order_id, lineitem_id, option_group_name, option_name
    ORDER BY pulled_at DESC, option_price DESC NULLS LAST, option_quantity DESC
) = 1
