-- The raw source lines under the first pull's stamp, each with its time as read.
WITH labelled AS (SELECT *, creation_time_utc AS pulled_at FROM source_order_items),
readings AS (
    SELECT DISTINCT pulled_at AS written, creation_time_utc AS read_time
    FROM {typed_line_versions: order_items=labelled}
)
SELECT s.*, '20240715T030000' AS pulled_at, read_time
FROM source_order_items s JOIN readings ON creation_time_utc = written
