WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS copies FROM gold_table_rows
)
SELECT
    table_name,
    count(row_key) AS row_count,
    count(DISTINCT row_key) FILTER (copies > 1) AS duplicate_keys,
    count(*) FILTER (list_count(row_key) < len(row_key)) AS null_key_rows,
    count(*) FILTER (widest > 64) AS overlong_rows,
    duplicate_keys + null_key_rows + overlong_rows = 0 AS passed
FROM gold_table_names LEFT JOIN counted USING (table_name)
GROUP BY table_name
