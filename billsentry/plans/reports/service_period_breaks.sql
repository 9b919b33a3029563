WITH periods AS (
    SELECT *, max(period_end_date) OVER (
                  PARTITION BY canonical_vendor_id, canonical_line_item_id
                  ORDER BY period_start_date, period_end_date, invoice_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM (SELECT DISTINCT canonical_vendor_id, canonical_line_item_id, invoice_id, period_start_date,
                          period_end_date
          FROM ${billed_lines}
          WHERE canonical_vendor_id IS NOT NULL AND canonical_line_item_id IS NOT NULL
            AND period_start_date <= period_end_date)
)
SELECT *, CASE WHEN period_start_date <= covered_until THEN 'overlap' ELSE 'gap' END AS break_type,
       CASE break_type WHEN 'overlap' THEN least(covered_until, period_end_date) - period_start_date + 1
            ELSE period_start_date - covered_until - 1 END::INT AS break_days
FROM periods WHERE period_start_date <> covered_until + 1
