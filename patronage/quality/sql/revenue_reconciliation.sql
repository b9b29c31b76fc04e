WITH parts (table_name, excluded, added, gold) AS (
    SELECT 'sales_trends_daily', NULL, NULL, sum(total_revenue) FROM sales_trends_daily
    UNION ALL
    SELECT 'discount_effectiveness', NULL, NULL, sum(total_revenue) FROM discount_effectiveness
    UNION ALL
    SELECT
        'location_performance',
        (SELECT sum(line_revenue) FROM silver_order_items WHERE restaurant_id IS NULL),
        NULL,
        sum(total_revenue)
    FROM location_performance
    UNION ALL
    SELECT
        'customer_clv_daily',
        (SELECT sum(line_revenue) FROM silver_order_items WHERE user_id IS NULL),
        (
            SELECT sum(option_price::DECIMAL(21, 2) * option_quantity)
            FROM silver_order_item_options JOIN silver_order_items USING (order_id, lineitem_id)
            WHERE user_id IS NOT NULL AND line_revenue IS NOT NULL
        ),
        sum(daily_spend)
    FROM customer_clv_daily
)
SELECT
    table_name,
    silver_total,
    coalesce(excluded, 0) AS excluded_total,
    coalesce(added, 0) AS option_total,
    coalesce(gold, 0) AS gold_total,
    gold_total - (silver_total - excluded_total + option_total) AS difference
FROM parts, (SELECT coalesce(sum(line_revenue), 0) AS silver_total FROM silver_order_items)
