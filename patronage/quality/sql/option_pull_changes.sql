WITH states AS (
    SELECT *
    FROM typed_option_versions
    WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, lineitem_id, option_group_name, option_name, pulled_at
        ORDER BY option_price DESC NULLS LAST, option_quantity DESC NULLS LAST
    ) = 1
)
SELECT
    order_id, lineitem_id, option_group_name, option_name, pulled_at,
    lag(pulled_at) OVER history AS previous_pulled_at,
    lag(option_price) OVER history AS old_price,
    option_price AS new_price,
    lag(option_quantity) OVER history AS old_quantity,
    option_quantity AS new_quantity
FROM states
WINDOW history AS (
    PARTITION BY order_id, lineitem_id, option_group_name, option_name ORDER BY pulled_at
)
QUALIFY previous_pulled_at IS NOT NULL
    AND (old_price IS DISTINCT FROM new_price OR old_quantity IS DISTINCT FROM new_quantity)
