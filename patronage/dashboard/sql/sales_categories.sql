SELECT DISTINCT item_category, (dense_rank() OVER (ORDER BY item_category))::INTEGER AS position
FROM sales_trends_daily
WHERE item_category IS NOT NULL
