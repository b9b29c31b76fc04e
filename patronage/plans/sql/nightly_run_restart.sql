SELECT * FROM nightly_run
UNION ALL
SELECT table_name, bronze_rows, NULL FROM extract_source_tables WHERE pulled_at = '20240715T030000'
