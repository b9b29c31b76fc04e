SELECT
    user_id, order_id, lineitem_id, restaurant_id, creation_time_utc,
    creation_time_utc::DATE AS order_date,
    item_category, is_loyalty, item_price, item_quantity,
    (item_price::DECIMAL(21, 2) * item_quantity)::DECIMAL(21, 2) AS line_revenue
FROM typed_line_versions
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL AND creation_time_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, lineitem_id
    ORDER BY pulled_at DESC, creation_time_utc DESC, item_price DESC NULLS LAST,
        item_quantity DESC NULLS LAST, user_id DESC NULLS LAST, restaurant_id DESC NULLS LAST,
        item_category DESC NULLS LAST, is_loyalty DESC NULLS LAST
) = 1
