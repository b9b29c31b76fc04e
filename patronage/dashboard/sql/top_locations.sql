SELECT
    restaurant_id,
    (row_number() OVER (ORDER BY revenue_rank, restaurant_id))::INTEGER AS position,
    total_revenue, revenue_rank
FROM location_performance
QUALIFY position <= 15
