SELECT coalesce(month, 'all') AS alert_month, coalesce(kind, 0) AS alert_type, count(*) AS alerts,
       count(DISTINCT canonical_vendor_id) AS vendor_count, count(DISTINCT invoice_id) AS invoice_count
FROM (SELECT strftime(alert_date, '%Y-%m') AS month, alert_type AS kind, canonical_vendor_id, invoice_id
      FROM ${alert_feed})
GROUP BY CUBE (month, kind) HAVING count(*) > 0
