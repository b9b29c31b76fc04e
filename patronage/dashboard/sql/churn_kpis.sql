SELECT
    count(*) AS customer_count,
    count(*) FILTER (is_at_risk) AS at_risk_count,
    avg(is_at_risk::INTEGER) AS at_risk_share,
    avg(days_since_last_order) AS avg_days_since_last_order,
    avg(avg_inter_order_gap_days)::DOUBLE AS avg_gap_days
FROM customer_churn_indicators
