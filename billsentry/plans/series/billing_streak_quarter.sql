SELECT *, lag(invoiced, 1, false) OVER quarters AND lag(invoiced, 2, false) OVER quarters AS expected
FROM ${period_activity_quarter}
WINDOW quarters AS (PARTITION BY canonical_vendor_id ORDER BY period_start)
