WITH labelled AS (
    SELECT 'user_id' AS column_name, user_id AS value, line_revenue FROM silver_order_items
    UNION ALL
    SELECT 'restaurant_id', restaurant_id, line_revenue FROM silver_order_items
    UNION ALL
    SELECT 'item_category', item_category, line_revenue FROM silver_order_items
),
spellings AS (
    SELECT
        column_name, value, lower(trim(value, ' ')) AS bare,
        count(*) AS line_count, coalesce(sum(line_revenue), 0) AS revenue
    FROM labelled
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT
    column_name, value, first_value(value) OVER same_label AS usual_value, line_count, revenue,
    sum(revenue) OVER same_label AS label_revenue
FROM spellings
WINDOW same_label AS (
    PARTITION BY column_name, regexp_replace(bare, '^0*([^ ])', '\1')
    ORDER BY line_count DESC, value
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY value <> usual_value
