-- What each customer spent in the quarters before and after the spend model's cut-off.
SELECT
    user_id,
    count(DISTINCT order_id) FILTER (order_date <= cutoff) AS orders_to_date,
    coalesce(sum(line_revenue) FILTER (cutoff - order_date BETWEEN 0 AND 89), 0) AS previous_spend,
    coalesce(sum(line_revenue) FILTER (order_date - cutoff BETWEEN 1 AND 90), 0) AS actual_spend
FROM (SELECT *, (SELECT as_of - 90 FROM reporting_date) AS cutoff FROM silver_order_items)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING orders_to_date > 0
