WITH months AS (
    SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS period_start,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend, max(invoice_date) AS last_date
    FROM current_headers WHERE invoice_date IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT canonical_vendor_id, (period_start + to_months(ahead))::DATE AS period_start,
           list(spend ORDER BY spend)[2] AS estimated_amount, min(spend) AS low_amount,
           max(spend) AS high_amount, max(last_date) AS last_invoice_date
    FROM months, (VALUES (1), (2), (3)) steps(ahead)
    WHERE canonical_vendor_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 3
)
FROM expected ANTI JOIN months USING (canonical_vendor_id, period_start)
WHERE period_start < (SELECT max(period_start) FROM months)
