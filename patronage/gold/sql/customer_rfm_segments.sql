WITH measures AS (
    SELECT
        user_id,
        max(order_date) AS last_order_date,
        (SELECT as_of FROM reporting_date) - max(order_date) AS recency,
        count(DISTINCT order_id) AS n,
        sum(line_revenue) AS spend
    FROM silver_order_items
    WHERE user_id IS NOT NULL
        AND order_date >= (SELECT as_of - INTERVAL 6 MONTH FROM reporting_date)
    GROUP BY user_id
)
SELECT
    user_id,
    recency::INTEGER AS recency_days,
    n::INTEGER AS frequency,
    TRY_CAST(spend AS DECIMAL(12, 2)) AS monetary,
    (CASE WHEN recency <= 7 THEN 5 WHEN recency <= 30 THEN 3 ELSE 1 END)::SMALLINT AS r_score,
    (CASE WHEN n >= 10 THEN 5 WHEN n >= 3 THEN 3 ELSE 1 END)::SMALLINT AS f_score,
    (CASE WHEN spend >= 500 THEN 5 WHEN spend >= 100 THEN 3 ELSE 1 END)::SMALLINT AS m_score,
    CASE
        WHEN r_score + f_score + m_score = 15 THEN 'VIP'
        WHEN r_score = 5 AND f_score = 1 THEN 'New Customer'
        WHEN r_score = 1 AND f_score = 1 THEN 'Churn Risk'
        ELSE 'Regular'
    END AS segment,
    last_order_date
FROM measures
