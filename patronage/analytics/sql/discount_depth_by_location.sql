SELECT
    restaurant_id,
    count(*) AS order_count,
    count(*) FILTER (discount_amount > 0) AS discounted_orders,
    sum(discount_amount) AS discount_total,
    discount_total::DOUBLE / nullif(
        greatest(sum(item_revenue + addon_revenue) FILTER (discount_amount > 0), 0), 0
    ) AS discount_depth,
    (avg(net_revenue) FILTER (discount_amount > 0))::DOUBLE AS avg_net_discounted,
    (avg(net_revenue) FILTER (discount_amount = 0))::DOUBLE AS avg_net_full_price
FROM order_totals
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id
