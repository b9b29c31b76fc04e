SELECT
    as_of_date, user_id,
    (as_of_date - max(order_date))::INTEGER AS recency_days,
    count(DISTINCT order_id)::INTEGER AS frequency,
    TRY_CAST(sum(line_revenue) AS DECIMAL(12, 2)) AS monetary,
    CASE
        WHEN recency_days <= 7 AND frequency >= 10 AND sum(line_revenue) >= 500 THEN 'VIP'
        WHEN recency_days <= 7 AND frequency < 3 THEN 'New Customer'
        WHEN recency_days > 30 AND frequency < 3 THEN 'Churn Risk'
        ELSE 'Regular'
    END AS segment
FROM silver_order_items
JOIN past_month_ends ON order_date BETWEEN as_of_date - INTERVAL 6 MONTH AND as_of_date
WHERE user_id IS NOT NULL
GROUP BY as_of_date, user_id
