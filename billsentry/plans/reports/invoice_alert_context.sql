WITH alerts AS ${alert_feed},
context AS (
    SELECT h.invoice_id, h.canonical_vendor_id, invoice_date,
           count(*) FILTER (alert_date >= invoice_date - 30) AS recent_vendor_alerts,
           max(alert_date) AS last_vendor_alert_date
    FROM current_headers h
    LEFT JOIN (FROM alerts WHERE alert_location = 2) a
      ON a.canonical_vendor_id = h.canonical_vendor_id AND alert_date <= invoice_date
    GROUP BY ALL
)
SELECT invoice_id, canonical_vendor_id, invoice_date,
       EXISTS (FROM alerts a WHERE a.invoice_id = c.invoice_id AND alert_type = 1) AS not_seen_alert,
       EXISTS (FROM alerts a WHERE a.invoice_id = c.invoice_id AND alert_type = 2) AS accrual_alert,
       recent_vendor_alerts, last_vendor_alert_date
FROM context c
