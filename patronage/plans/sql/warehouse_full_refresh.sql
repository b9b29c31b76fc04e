SELECT
    table_name,
    count(*) FILTER (widest <= 64) AS row_count,
    count(*) FILTER (widest > 64) AS rejected_rows,
    coalesce(CASE table_name
        WHEN 'loyalty_program_comparison'
        THEN (SELECT sum(repeat_orders)::DECIMAL(38, 2) FROM loyalty_program_comparison)
        ELSE sum(control) FILTER (widest <= 64)
    END, 0) AS control_total
FROM gold_table_names LEFT JOIN gold_table_rows USING (table_name)
WHERE table_name <> 'customer_clv_daily'
GROUP BY table_name
