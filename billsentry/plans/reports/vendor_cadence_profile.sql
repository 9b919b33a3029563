WITH runs AS (
    SELECT canonical_vendor_id, idle_so_far, count(*) FILTER (invoiced) AS months
    FROM (SELECT *, count(*) FILTER (NOT invoiced)
                    OVER (PARTITION BY canonical_vendor_id ORDER BY period_start) AS idle_so_far
          FROM ${period_activity_month})
    GROUP BY ALL
)
SELECT canonical_vendor_id, count(*) AS billing_days, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date, median(since_previous) AS median_gap_days,
       max(since_previous)::INT AS max_gap_days, max(longest)::INT AS longest_month_run,
       CASE WHEN billing_days = 1 THEN 'single' WHEN median_gap_days < 25 THEN 'frequent'
            WHEN median_gap_days <= 35 THEN 'monthly'
            WHEN median_gap_days BETWEEN 80 AND 100 THEN 'quarterly'
            WHEN median_gap_days BETWEEN 350 AND 380 THEN 'yearly' ELSE 'irregular' END AS cadence
FROM ${billing_days}
JOIN (SELECT canonical_vendor_id, max(months) AS longest FROM runs GROUP BY ALL) USING (canonical_vendor_id)
GROUP BY canonical_vendor_id
