WITH RECURSIVE bought AS MATERIALIZED (
    SELECT DISTINCT order_id, item_category
    FROM silver_order_items
    WHERE item_quantity > 0 AND item_category IS NOT NULL
),
subsets(order_id, members) AS (
    SELECT order_id, [item_category] FROM bought
    UNION ALL
    SELECT order_id, list_append(members, item_category)
    FROM subsets JOIN bought USING (order_id)
    WHERE item_category > members[-1]
),
counted AS (
    SELECT members, count(*) AS n, (SELECT count(DISTINCT order_id) FROM bought) AS baskets
    FROM subsets
    GROUP BY members
),
rules AS (
    SELECT *, list_filter(members, lambda member: member <> then_category) AS if_categories
    FROM (SELECT *, unnest(members) AS then_category FROM counted)
    WHERE len(members) > 1 AND n >= 10 AND 1000 * n >= baskets
)
SELECT
    if_categories, then_category, r.n AS order_count, r.n / r.baskets AS support,
    r.n / others.n AS confidence, confidence / (alone.n / r.baskets) AS lift
FROM rules r
JOIN counted others ON others.members = if_categories
JOIN counted alone ON alone.members = [then_category]
