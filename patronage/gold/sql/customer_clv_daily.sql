WITH totals AS (
    SELECT l.*, line_revenue + coalesce((
        SELECT sum(option_price::DECIMAL(21, 2) * option_quantity)
        FROM silver_order_item_options o
        WHERE o.order_id = l.order_id AND o.lineitem_id = l.lineitem_id
    ), 0) AS line_total
    FROM silver_order_items l
    WHERE user_id IS NOT NULL
),
running AS (
    SELECT
        user_id, order_date,
        sum(line_total) AS spend,
        count(DISTINCT order_id) AS daily_orders,
        sum(sum(line_total)) OVER so_far AS exact_value,
        sum(count(DISTINCT order_id)) OVER so_far AS n,
        order_date - min(order_date) OVER so_far AS age,
        lead(order_date) OVER so_far IS NULL AS is_latest
    FROM totals
    GROUP BY user_id, order_date
    WINDOW so_far AS (PARTITION BY user_id ORDER BY order_date)
),
narrowed AS (SELECT *, TRY_CAST(exact_value AS DECIMAL(12, 2)) AS clv FROM running)
SELECT
    user_id,
    order_date AS snapshot_date,
    TRY_CAST(spend AS DECIMAL(12, 2)) AS daily_spend,
    clv AS cumulative_spend,
    n::INTEGER AS order_count_to_date,
    TRY_CAST(round(((exact_value * 1000)::HUGEINT // n)::DECIMAL(30) * 0.001, 2) AS DECIMAL(10, 2))
        AS avg_order_value,
    clv AS clv_to_date,
    CASE
        WHEN clv >= (SELECT quantile_disc(clv, 0.8) FROM narrowed WHERE is_latest) THEN 'High'
        WHEN clv <= (SELECT quantile_disc(clv, 0.2) FROM narrowed WHERE is_latest) THEN 'Low'
        ELSE 'Medium'
    END AS clv_tier,
    age::INTEGER AS days_since_first_order,
    daily_orders::INTEGER AS daily_order_count
FROM narrowed
