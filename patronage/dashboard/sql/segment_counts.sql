SELECT
    segment,
    count(*) AS customer_count,
    (row_number() OVER (ORDER BY count(*) DESC, segment))::INTEGER AS position
FROM customer_rfm_segments
GROUP BY segment
