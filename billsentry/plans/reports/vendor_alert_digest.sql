SELECT canonical_vendor_id, invoice_rows, spend,
       count(*) FILTER (alert_type = 1) AS not_seen_alerts,
       count(*) FILTER (alert_type = 2) AS accrual_alerts,
       count(*) FILTER (alert_type = 3) AS increase_alerts,
       count(*) FILTER (alert_type = 4) AS overdue_alerts,
       max(alert_date) AS latest_alert_date,
       first(alert_text ORDER BY alert_date DESC, alert_type, alert_text) AS latest_alert_text
FROM (SELECT canonical_vendor_id, count(*) AS invoice_rows,
             coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend
      FROM headers WHERE canonical_vendor_id IS NOT NULL GROUP BY ALL)
LEFT JOIN ${alert_feed} USING (canonical_vendor_id)
GROUP BY ALL
