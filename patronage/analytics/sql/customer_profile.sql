WITH spans AS (
    SELECT
        user_id,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        count(DISTINCT order_id) AS order_count
    FROM silver_order_items
    GROUP BY user_id
),
homes AS (
    SELECT user_id, restaurant_id AS home_restaurant_id
    FROM silver_order_items
    WHERE restaurant_id IS NOT NULL
    GROUP BY user_id, restaurant_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT order_id) DESC, restaurant_id
    ) = 1
),
favourites AS (
    SELECT user_id, item_category AS favourite_category
    FROM silver_order_items
    WHERE item_category IS NOT NULL
    GROUP BY user_id, item_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_category) = 1
)
SELECT spans.*, clv_to_date, clv_tier, segment, is_at_risk, home_restaurant_id, favourite_category
FROM spans
JOIN clv_latest_tiers USING (user_id)
JOIN customer_churn_indicators USING (user_id)
LEFT JOIN customer_rfm_segments USING (user_id)
LEFT JOIN homes USING (user_id)
LEFT JOIN favourites USING (user_id)
