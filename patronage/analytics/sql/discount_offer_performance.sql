WITH redeemed AS (
    SELECT *, row_number() OVER (PARTITION BY option_group_name, option_name, order_id) AS turn
    FROM silver_order_item_options SEMI JOIN silver_order_items USING (order_id, lineitem_id)
    WHERE option_price < 0
)
SELECT
    option_group_name, option_name,
    count(*) AS redemptions,
    -sum(option_price::DECIMAL(21, 2) * option_quantity) AS discount_total,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    sum(net_revenue) FILTER (turn = 1) AS order_net_revenue
FROM redeemed JOIN order_totals USING (order_id)
GROUP BY ALL
