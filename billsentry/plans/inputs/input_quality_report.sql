WITH names AS (
    SELECT 'invoices' AS table_name,
           unnest(['invoice_id', 'canonical_vendor_id', 'invoice_date', 'due_date',
                   'period_start_date', 'period_end_date', 'total_amount']) AS column_name
    UNION ALL
    SELECT 'invoice_lines',
           unnest(['invoice_id', 'line_item_id', 'canonical_line_item_id', 'period_start_date',
                   'period_end_date', 'total_amount', 'description'])
),
profiles AS (
    (WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM invoices)
     SELECT 'invoices' AS table_name, * FROM ${column_quality})
    UNION ALL
    (WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM invoice_lines)
     SELECT 'invoice_lines', * FROM ${column_quality})
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count,
       coalesce(profiles.missing, 0) AS missing, coalesce(invalid, 0) AS invalid,
       coalesce(distinct_values, 0) AS distinct_values, earliest, latest
FROM names LEFT JOIN profiles USING (table_name, column_name)
