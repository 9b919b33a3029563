WITH deciding AS (
    FROM ${typed_corrections}
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT invoice_id, canonical_vendor_id, invoice_date, due_date, period_start_date, period_end_date,
       total_amount
FROM (FROM deciding WHERE NOT voided
      UNION ALL BY NAME
      FROM current_headers ANTI JOIN deciding USING (invoice_id))
