WITH headers AS (
    SELECT
        order_id, user_id, restaurant_id, creation_time_utc AS order_time, order_date,
        count(*) OVER whole AS line_count,
        coalesce(sum(line_revenue) OVER whole, 0) AS item_revenue
    FROM silver_order_items
    WINDOW whole AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (whole ORDER BY creation_time_utc, lineitem_id::BIGINT) = 1
),
extras AS (
    SELECT
        order_id,
        sum(option_price::DECIMAL(21, 2) * option_quantity) FILTER (option_price > 0) AS addons,
        -sum(option_price::DECIMAL(21, 2) * option_quantity) FILTER (option_price < 0) AS discounts
    FROM silver_order_item_options SEMI JOIN silver_order_items USING (order_id, lineitem_id)
    GROUP BY order_id
)
SELECT
    headers.*,
    coalesce(addons, 0) AS addon_revenue,
    coalesce(discounts, 0) AS discount_amount,
    item_revenue + addon_revenue - discount_amount AS net_revenue
FROM headers LEFT JOIN extras USING (order_id)
