-- Each correction that names an invoice, once and typed.
WITH raw AS (SELECT DISTINCT * FROM invoice_corrections)
FROM ${typed_cells} WHERE invoice_id IS NOT NULL
