WITH overlapping AS (
    SELECT *
    FROM timed_source_lines
    WHERE read_time > (SELECT mark - INTERVAL 72 HOUR FROM stored_line_mark)
)
SELECT
    p.order_id, p.lineitem_id, p.creation_time_utc, p.line_revenue,
    CASE
        WHEN s.order_id IS NOT NULL THEN if(p IS DISTINCT FROM s, 'corrected', 'repeat')
        WHEN p.creation_time_utc > (SELECT mark FROM stored_line_mark) THEN 'new'
        ELSE 'recovered'
    END AS status
FROM {silver_order_items: order_items=overlapping} p
LEFT JOIN silver_order_items s USING (order_id, lineitem_id)
