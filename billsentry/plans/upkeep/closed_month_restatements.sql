-- The books are rebuilt in full at every close at which something happened.
WITH versions AS (
    SELECT *, date_trunc('month', coalesce(corrected_at, received_at))::DATE AS known_in
    FROM (FROM ${typed_corrections}
          UNION ALL BY NAME
          SELECT *, false AS voided FROM headers WHERE invoice_id IS NOT NULL)
),
closes AS (
    SELECT DISTINCT known_in AS close_month, just_before
    FROM versions, (VALUES (true), (false)) AS sides(just_before) WHERE known_in IS NOT NULL
),
books AS (
    FROM closes JOIN versions
      ON coalesce(known_in, '0001-01-01') <= close_month - just_before::INTEGER
    QUALIFY row_number() OVER (
        PARTITION BY close_month, just_before, invoice_id
        ORDER BY corrected_at DESC NULLS LAST, correction_id DESC, received_at DESC NULLS LAST,
                 canonical_vendor_id DESC NULLS LAST, invoice_date DESC NULLS LAST,
                 due_date DESC NULLS LAST, period_start_date DESC NULLS LAST,
                 period_end_date DESC NULLS LAST, total_amount DESC NULLS LAST) = 1
)
SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS period_start, close_month,
       coalesce(sum(total_amount) FILTER (just_before), 0)::DECIMAL(28, 2) AS previous_spend,
       coalesce(sum(total_amount) FILTER (NOT just_before), 0)::DECIMAL(28, 2) AS restated_spend,
       (restated_spend - previous_spend)::DECIMAL(28, 2) AS adjustment
FROM books
WHERE NOT voided AND canonical_vendor_id IS NOT NULL AND period_start < close_month
GROUP BY 1, 2, 3
HAVING adjustment <> 0
