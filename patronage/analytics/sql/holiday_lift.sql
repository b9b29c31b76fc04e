WITH trading_days AS (
    SELECT restaurant_id, sales_date, is_holiday, coalesce(sum(total_revenue), 0) AS revenue
    FROM sales_trends_daily
    WHERE restaurant_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    h.restaurant_id,
    h.sales_date AS holiday_date,
    h.revenue,
    count(o.sales_date)::INTEGER AS baseline_days,
    avg(o.revenue)::DOUBLE AS baseline_revenue,
    CASE WHEN baseline_revenue > 0 THEN h.revenue::DOUBLE / baseline_revenue END AS lift
FROM trading_days h
LEFT JOIN trading_days o
    ON o.restaurant_id = h.restaurant_id
    AND NOT o.is_holiday
    AND abs(o.sales_date - h.sales_date) IN (7, 14, 21, 28)
WHERE h.is_holiday
GROUP BY h.restaurant_id, h.sales_date, h.revenue
