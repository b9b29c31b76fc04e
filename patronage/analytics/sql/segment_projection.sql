WITH RECURSIVE known AS (
    SELECT unnest(['VIP', 'New Customer', 'Churn Risk', 'Regular', 'Lapsed']) AS state
),
pooled AS (
    SELECT a.state AS origin, b.state AS target, coalesce(sum(customer_count), 0) AS moved
    FROM known a
    JOIN known b ON true
    LEFT JOIN rfm_segment_migration ON from_state = a.state AND to_state = b.state
    GROUP BY ALL
),
chances AS (
    SELECT origin, target, coalesce(
        moved::DOUBLE / nullif(sum(moved) OVER (PARTITION BY origin), 0), (origin = target)::DOUBLE
    ) AS chance
    FROM pooled
),
projected (months_ahead, state, expected_customers) AS (
    SELECT 0, state, coalesce(sum(customer_count), 0)::DOUBLE
    FROM known LEFT JOIN rfm_segment_migration ON to_state = state AND as_of_date = '2024-06-30'
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM projected JOIN chances ON origin = state
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM projected
