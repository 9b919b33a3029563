SELECT invoice_id, max(later_end_date) AS latest_period_end_date
FROM ${invoice_line_detail} WHERE invoice_id IS NOT NULL GROUP BY invoice_id
