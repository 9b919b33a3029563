SELECT *, 'month' AS grain FROM ${no_invoice_received_monthly}
UNION ALL
SELECT *, 'quarter' FROM ${no_invoice_received_quarterly}
