SELECT
    order_id, lineitem_id, option_group_name, option_name,
    (option_price::DECIMAL(21, 2) * option_quantity)::DECIMAL(21, 2) AS option_revenue,
    if(order_id IN (SELECT order_id FROM silver_order_items), 'line_missing', 'order_missing')
        AS reason
FROM silver_order_item_options ANTI JOIN silver_order_items USING (order_id, lineitem_id)
