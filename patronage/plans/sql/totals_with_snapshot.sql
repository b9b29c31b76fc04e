-- The same, and the snapshot of the reporting date alone.
SELECT * FROM stored_table_totals
UNION ALL
SELECT 'clv_snapshots', count(*), coalesce(sum(clv_to_date), 0)
FROM (
    SELECT clv_to_date
    FROM customer_clv_daily
    WHERE snapshot_date <= (SELECT as_of FROM reporting_date)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1
)
