-- Each restaurant's revenue on the forecast days, and on their weekdays just before the cut-off.
WITH dated AS (
    SELECT *, (SELECT as_of - 28 FROM reporting_date) AS cutoff FROM silver_order_items
),
sold AS (SELECT restaurant_id, order_date, sum(line_revenue) AS revenue FROM dated GROUP BY ALL),
days AS (
    SELECT restaurant_id, cutoff, unnest(range(28))::INTEGER AS n
    FROM (SELECT DISTINCT restaurant_id, cutoff FROM dated WHERE order_date <= cutoff)
    WHERE restaurant_id IS NOT NULL
)
SELECT
    d.restaurant_id,
    cutoff + 1 + n AS sales_date,
    coalesce(ahead.revenue, 0) AS actual_revenue,
    coalesce(behind.revenue, 0) AS baseline_revenue
FROM days d
LEFT JOIN sold ahead ON ahead.restaurant_id = d.restaurant_id AND ahead.order_date = cutoff + 1 + n
LEFT JOIN sold behind
    ON behind.restaurant_id = d.restaurant_id AND behind.order_date = cutoff - 6 + n % 7
