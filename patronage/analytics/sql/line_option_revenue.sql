SELECT order_id, lineitem_id, sum(option_price::DECIMAL(21, 2) * option_quantity) AS option_revenue
FROM silver_order_item_options SEMI JOIN silver_order_items USING (order_id, lineitem_id)
GROUP BY order_id, lineitem_id
HAVING bool_or(option_price <> 0)
