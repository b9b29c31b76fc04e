-- Every raw option with its values typed; what cannot be read is null.
SELECT
    order_id::VARCHAR AS order_id,
    lineitem_id::VARCHAR AS lineitem_id,
    option_group_name,
    option_name,
    CASE
        WHEN regexp_full_match(option_price, ' *[+-]?\d+(\.\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim(option_price, ' ') AS DECIMAL(18, 2)) AS DECIMAL(10, 2))
    END AS option_price,
    TRY_CAST(option_quantity AS INTEGER) AS option_quantity,
    pulled_at
FROM order_item_options
