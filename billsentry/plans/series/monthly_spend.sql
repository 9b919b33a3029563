SELECT c.canonical_vendor_id, period_start, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend
FROM ${vendor_calendar_month} c
LEFT JOIN headers h
  ON h.canonical_vendor_id = c.canonical_vendor_id AND date_trunc('month', invoice_date) = period_start
GROUP BY ALL
