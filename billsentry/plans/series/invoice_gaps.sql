SELECT invoice_id, canonical_vendor_id, invoice_date,
       CASE WHEN canonical_vendor_id IS NOT NULL THEN invoice_date - lag(invoice_date) OVER (
           PARTITION BY canonical_vendor_id ORDER BY invoice_date NULLS LAST, invoice_id NULLS LAST)
       END::INT AS gap_days
FROM headers
