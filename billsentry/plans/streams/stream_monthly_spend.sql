SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS period_start,
       count(*) AS invoice_rows, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend,
       min(invoice_date) AS first_invoice_date
FROM headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
