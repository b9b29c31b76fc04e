WITH sightings AS (
    SELECT
        pulled_at,
        max(creation_time_utc) AS seen,
        row_number() OVER (PARTITION BY order_id, lineitem_id ORDER BY pulled_at) = 1 AS is_new
    FROM typed_line_versions
    WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL AND creation_time_utc IS NOT NULL
    GROUP BY order_id, lineitem_id, pulled_at
),
pulls AS (SELECT pulled_at, max(seen) AS latest FROM sightings GROUP BY pulled_at),
marks AS (
    SELECT pulled_at, (SELECT max(latest) FROM pulls e WHERE e.pulled_at < p.pulled_at) AS mark_before
    FROM pulls p
)
SELECT
    pulled_at, mark_before,
    count(*) FILTER (is_new) AS new_lines,
    count(*) FILTER (is_new AND seen <= mark_before) AS late_lines,
    (max(mark_before::DATE - seen::DATE) FILTER (is_new AND seen <= mark_before))::INTEGER
        AS max_days_behind
FROM sightings JOIN marks USING (pulled_at)
GROUP BY pulled_at, mark_before
