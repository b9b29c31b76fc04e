SELECT order_id, lineitem_id, missing, order_date, line_revenue
FROM (
    SELECT *, 'user_id' AS missing FROM silver_order_items WHERE user_id IS NULL
    UNION ALL
    SELECT *, 'is_loyalty' FROM silver_order_items WHERE is_loyalty IS NULL
    UNION ALL
    SELECT *, 'restaurant_id' FROM silver_order_items WHERE restaurant_id IS NULL
)
