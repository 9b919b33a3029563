WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM invoices)
SELECT raw.invoice_id, raw.canonical_vendor_id, t.invoice_date, t.due_date, t.period_start_date,
       t.period_end_date, raw.total_amount
FROM raw JOIN ${typed_cells} t USING (row_no)
