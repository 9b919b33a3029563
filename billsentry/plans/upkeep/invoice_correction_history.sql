SELECT invoice_id, (row_number() OVER versions)::INT AS version, correction_id,
       corrected_at AS valid_from, lead(corrected_at) OVER versions AS valid_to, voided,
       CASE WHEN NOT voided THEN canonical_vendor_id END AS canonical_vendor_id,
       CASE WHEN NOT voided THEN invoice_date END AS invoice_date,
       CASE WHEN NOT voided THEN total_amount END AS total_amount
FROM (SELECT *, false AS voided FROM current_headers UNION ALL BY NAME FROM ${typed_corrections})
WINDOW versions AS (PARTITION BY invoice_id ORDER BY corrected_at NULLS FIRST, correction_id)
