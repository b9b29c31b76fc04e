SELECT * EXCLUDE (is_at_risk), rank() OVER (ORDER BY days_since_last_order DESC) AS inactivity_rank
FROM customer_churn_indicators
WHERE is_at_risk
