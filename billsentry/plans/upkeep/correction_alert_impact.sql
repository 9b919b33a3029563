WITH corrected AS ${apply_invoice_corrections},
raw_feed AS ${alert_feed},
corrected_feed AS (WITH headers AS (FROM corrected) FROM ${alert_feed})
SELECT *, 'withdrawn' AS status FROM (FROM raw_feed EXCEPT FROM corrected_feed)
UNION ALL
SELECT *, 'added' FROM (FROM corrected_feed EXCEPT FROM raw_feed)
