SELECT
    count(DISTINCT user_id) AS customer_count,
    count(*) FILTER (segment = 'VIP') AS vip_count,
    count(*) FILTER (segment = 'Churn Risk') AS churn_risk_count
FROM customer_rfm_segments
