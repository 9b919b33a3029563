SELECT d.period_start AS alert_date,
       canonical_vendor_id || ' generally charges between on ' || usual_day
           || ' day of each quarter invoices are sent. On ' || d.period_start || ', an invoice from '
           || canonical_vendor_id || ' has not been received' AS alert_text,
       4 AS alert_type, 2 AS alert_location, NULL::VARCHAR AS invoice_id, canonical_vendor_id
FROM ${vendor_calendar_day} d
JOIN ${billing_streak_quarter} p USING (canonical_vendor_id)
JOIN ${usual_billing_day_quarter} USING (canonical_vendor_id)
WHERE p.period_start = date_trunc('quarter', d.period_start) AND expected
  AND d.period_start - p.period_start + 1 > usual_day
  AND coalesce(first_invoice_date > d.period_start, true)
