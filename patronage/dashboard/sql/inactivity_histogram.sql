WITH extent AS (
    SELECT min(days_since_last_order) AS lo, max(days_since_last_order) - lo AS width
    FROM customer_churn_indicators
    HAVING count(*) > 0
),
binned AS (
    SELECT
        days_since_last_order AS inactive,
        if(width = 0, 1, least(40, 40 * (inactive - lo) // width + 1)) AS bin
    FROM customer_churn_indicators, extent
),
bins AS (SELECT *, unnest(range(1, 41)) AS bin FROM extent)
SELECT
    bin::INTEGER AS bin,
    (lo + (bin - 1) * width * 0.025)::DECIMAL(12, 3) AS lower_days,
    (lo + bin * width * 0.025)::DECIMAL(12, 3) AS upper_days,
    count(inactive) AS customer_count,
    count(*) FILTER (inactive > 45) AS at_risk_count
FROM bins LEFT JOIN binned USING (bin)
GROUP BY ALL
