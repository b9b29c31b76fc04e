SELECT restaurant_id, orders_per_day, avg_order_value, total_revenue FROM location_performance
