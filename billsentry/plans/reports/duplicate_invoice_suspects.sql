SELECT invoice_id, canonical_vendor_id, invoice_date, total_amount,
       lag(invoice_id) OVER alike AS earlier_invoice_id,
       (invoice_date - lag(invoice_date) OVER alike)::INT AS days_apart,
       coalesce(period_start_date = lag(period_start_date) OVER alike
                AND period_end_date = lag(period_end_date) OVER alike, false) AS same_period
FROM current_headers
WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL AND total_amount > 0
WINDOW alike AS (PARTITION BY canonical_vendor_id, total_amount ORDER BY invoice_date, invoice_id)
QUALIFY days_apart <= 7
