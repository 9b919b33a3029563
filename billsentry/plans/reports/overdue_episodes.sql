WITH episodes AS (
    SELECT canonical_vendor_id, grain, date_trunc(grain, alert_date)::DATE AS period_start,
           min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date,
           count(*)::INT AS alert_days
    FROM (SELECT *, 'month' AS grain FROM ${no_invoice_received_monthly}
          UNION ALL SELECT *, 'quarter' FROM ${no_invoice_received_quarterly})
    GROUP BY ALL
)
SELECT *, CASE WHEN next_invoice_date IS NULL THEN 'silent'
               WHEN date_trunc(grain, next_invoice_date) = period_start THEN 'late'
               ELSE 'skipped' END AS outcome
FROM (SELECT *, (SELECT min(invoice_date) FROM headers h
                 WHERE h.canonical_vendor_id = e.canonical_vendor_id AND invoice_date > last_alert_date)
                AS next_invoice_date
      FROM episodes e)
