WITH merged_lines AS (SELECT * FROM silver_items_upsert)
SELECT * FROM {sales_trends_daily: silver_order_items=merged_lines}
