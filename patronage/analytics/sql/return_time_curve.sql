WITH visits AS (
    SELECT DISTINCT user_id, order_date
    FROM silver_order_items
    WHERE user_id IS NOT NULL AND order_date <= DATE '2024-06-30'
),
waits AS (
    SELECT
        if(bool_or(other.order_date < own.order_date), 'repeat', 'first') AS visit,
        min(other.order_date) FILTER (other.order_date > own.order_date) AS came_back,
        (coalesce(came_back, DATE '2024-06-30') - own.order_date)::INTEGER AS days
    FROM visits own JOIN visits other USING (user_id)
    GROUP BY user_id, own.order_date
),
lengths AS (
    SELECT
        visit, days,
        (SELECT count(*) FROM waits longer WHERE longer.visit = w.visit AND longer.days >= w.days)
            AS waiting,
        count(came_back) AS returned,
        count(*) - count(came_back) AS still_open
    FROM waits w
    GROUP BY visit, days
)
SELECT *, product(1 - returned / waiting) OVER (PARTITION BY visit ORDER BY days) AS away_probability
FROM lengths
