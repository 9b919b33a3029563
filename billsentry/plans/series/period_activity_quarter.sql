SELECT c.canonical_vendor_id, period_start, min(invoice_date) AS first_invoice_date,
       count(invoice_date) > 0 AS invoiced
FROM ${vendor_calendar_quarter} c
LEFT JOIN headers h
  ON h.canonical_vendor_id = c.canonical_vendor_id AND date_trunc('quarter', invoice_date) = period_start
GROUP BY ALL
