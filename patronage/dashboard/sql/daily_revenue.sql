SELECT
    sales_date,
    sum(coalesce(s.total_revenue, 0)) AS total_revenue,
    sum(coalesce(s.total_revenue, 0)) FILTER (item_category IN ('Bowls', 'Salads', 'Drinks'))
        AS chosen_revenue
FROM sales_trends_daily s
GROUP BY sales_date
