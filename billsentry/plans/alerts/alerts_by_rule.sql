-- The alerts of all five rules over the relations "headers" and "lines".
SELECT 1 AS rule, * FROM ${vendor_not_seen_in_a_while}
UNION ALL SELECT 2, * FROM ${accrual_alert}
UNION ALL SELECT 3, * FROM ${large_month_increase_mtd}
UNION ALL SELECT 4, * FROM ${no_invoice_received_monthly}
UNION ALL SELECT 5, * FROM ${no_invoice_received_quarterly}
