SELECT *, lag(invoiced, 1, false) OVER months AND lag(invoiced, 2, false) OVER months
          AND lag(invoiced, 3, false) OVER months AS expected
FROM ${period_activity_month}
WINDOW months AS (PARTITION BY canonical_vendor_id ORDER BY period_start)
