-- The mark is read like a line's time, so it is passed through the same typing.
WITH as_line AS (
    SELECT * FROM source_order_items WHERE false
    UNION ALL BY NAME
    SELECT CASE WHEN json_valid(body) THEN body ->> 'last_watermark' END AS creation_time_utc,
        '' AS pulled_at
    FROM watermark_manifest
    WHERE table_name = 'order_items'
)
SELECT coalesce(max(creation_time_utc), TIMESTAMP '2020-01-01') AS mark
FROM {typed_line_versions: order_items=as_line}
