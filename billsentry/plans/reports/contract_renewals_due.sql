WITH last_lines AS (
    SELECT *, period_end_date - (SELECT max(invoice_date) FROM current_headers) AS days_left
    FROM ${billed_lines}
    WHERE canonical_line_item_id IS NOT NULL AND period_end_date IS NOT NULL
      AND canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY canonical_vendor_id, canonical_line_item_id
                               ORDER BY period_end_date DESC, invoice_date DESC, line_item_id) = 1
)
SELECT canonical_vendor_id, canonical_line_item_id, item_name, invoice_id, period_end_date AS ends_on,
       days_left::INT AS days_left, total_amount
FROM last_lines LEFT JOIN ${typed_items} USING (canonical_line_item_id)
WHERE period_end_date - invoice_date > 90 AND days_left BETWEEN 1 AND 90
