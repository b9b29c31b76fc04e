-- Every raw line with its values typed; what cannot be read is null.
SELECT
    user_id,
    order_id::VARCHAR AS order_id,
    lineitem_id::VARCHAR AS lineitem_id,
    nullif(restaurant_id, '') AS restaurant_id,
    CASE
        WHEN regexp_full_match(
            trim(creation_time_utc, ' '),
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'
        ) AND NOT starts_with(trim(creation_time_utc, ' '), '0000')
        THEN TRY_CAST(trim(creation_time_utc, ' Z') AS TIMESTAMP)
    END AS creation_time_utc,
    item_category,
    is_loyalty,
    CASE
        WHEN regexp_full_match(item_price, ' *[+-]?\d+(\.\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim(item_price, ' ') AS DECIMAL(18, 2)) AS DECIMAL(10, 2))
    END AS item_price,
    TRY_CAST(item_quantity AS INTEGER) AS item_quantity,
    pulled_at
FROM order_items
