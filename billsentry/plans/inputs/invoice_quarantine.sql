WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM invoices),
conflicts AS (
    SELECT invoice_id FROM (SELECT DISTINCT * FROM ${parse_invoices})
    GROUP BY invoice_id HAVING count(*) > 1
)
SELECT raw.* EXCLUDE (received_at, row_no),
       concat_ws(',',
           CASE WHEN t.invoice_id IS NULL THEN 'no_id' END,
           CASE WHEN t.canonical_vendor_id IS NULL THEN 'no_vendor' END,
           CASE WHEN t.invoice_date IS NULL THEN 'no_date' END,
           CASE WHEN t.total_amount IS NULL THEN 'no_amount' END,
           CASE WHEN t.due_date < t.invoice_date THEN 'due_before_invoice' END,
           CASE WHEN t.period_end_date < t.period_start_date THEN 'period_reversed' END,
           CASE WHEN c.invoice_id IS NOT NULL THEN 'conflicting_id' END) AS reasons
FROM raw JOIN ${typed_cells} t USING (row_no) LEFT JOIN conflicts c ON c.invoice_id = t.invoice_id
WHERE reasons <> ''
