-- Each vendor's distinct invoice dates, with the days since the previous and until the next.
SELECT *, invoice_date - lag(invoice_date) OVER dates AS since_previous,
       lead(invoice_date) OVER dates - invoice_date AS until_next
FROM (SELECT DISTINCT canonical_vendor_id, invoice_date FROM headers
      WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL)
WINDOW dates AS (PARTITION BY canonical_vendor_id ORDER BY invoice_date)
