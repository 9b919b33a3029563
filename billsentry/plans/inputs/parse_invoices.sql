SELECT invoice_id, canonical_vendor_id, invoice_date, due_date, period_start_date, period_end_date,
       total_amount
FROM headers
