SELECT rule_name, threshold_days, year(invoice_date)::INT AS alert_year, count(*) AS alerts,
       count(DISTINCT canonical_vendor_id) AS vendor_count
FROM (SELECT 'vendor_not_seen_in_a_while' AS rule_name, canonical_vendor_id, invoice_date, gap_days AS days
      FROM ${invoice_gaps}
      UNION ALL
      SELECT 'accrual_alert', canonical_vendor_id, invoice_date, latest_period_end_date - invoice_date
      FROM headers JOIN ${latest_period_end} USING (invoice_id))
JOIN (SELECT unnest([30, 45, 60, 90, 120, 180, 365]) AS threshold_days) ON days > threshold_days
GROUP BY ALL
