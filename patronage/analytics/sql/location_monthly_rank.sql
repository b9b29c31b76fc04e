WITH ranked AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start, restaurant_id,
        coalesce(sum(line_revenue), 0) AS revenue,
        (dense_rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INTEGER AS revenue_rank
    FROM silver_order_items
    WHERE restaurant_id IS NOT NULL
    GROUP BY month_start, restaurant_id
)
SELECT
    r.*,
    m.revenue_rank AS previous_rank,
    y.revenue AS revenue_year_ago,
    CASE WHEN y.revenue > 0 THEN TRY_CAST(round((
        ((r.revenue - y.revenue) * 100)::HUGEINT * 100000 // (y.revenue * 100)::HUGEINT
    )::DECIMAL(30) * 0.001, 2) AS DECIMAL(18, 2)) END AS growth_pct
FROM ranked r
LEFT JOIN ranked m
    ON m.restaurant_id = r.restaurant_id AND m.month_start = r.month_start - INTERVAL 1 MONTH
LEFT JOIN ranked y
    ON y.restaurant_id = r.restaurant_id AND y.month_start = r.month_start - INTERVAL 1 YEAR
