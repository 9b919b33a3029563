SELECT invoice_id, canonical_vendor_id, invoice_date, due_date, period_start_date, period_end_date,
       total_amount, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM headers WHERE invoice_id IS NOT NULL GROUP BY ALL
