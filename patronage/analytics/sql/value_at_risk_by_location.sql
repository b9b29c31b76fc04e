SELECT
    home_restaurant_id,
    count(*) AS customer_count,
    count(*) FILTER (is_at_risk) AS at_risk_count,
    count(*) FILTER (is_at_risk AND clv_tier = 'High') AS high_value_at_risk_count,
    coalesce(sum(clv_to_date), 0) AS total_clv,
    coalesce(sum(clv_to_date) FILTER (is_at_risk), 0) AS at_risk_clv
FROM customer_profile
GROUP BY home_restaurant_id
