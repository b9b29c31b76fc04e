-- What the churn model is asked on the cut-off, and what then happened.
SELECT
    user_id,
    min(cutoff - order_date) FILTER (order_date <= cutoff)::INTEGER AS days_inactive,
    NOT bool_or(order_date - cutoff BETWEEN 1 AND 46) AS churned
FROM (SELECT *, (SELECT as_of - 46 FROM reporting_date) AS cutoff FROM silver_order_items)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING days_inactive IS NOT NULL
