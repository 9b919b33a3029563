WITH terms AS (
    SELECT canonical_vendor_id, (due_date - invoice_date)::INT AS days
    FROM current_headers WHERE due_date IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY canonical_vendor_id, days
    QUALIFY row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY count(*) DESC, days) = 1
), billed AS (
    SELECT invoice_id, TRY_CAST(sum(total_amount) AS DECIMAL(18, 2)) AS derived_amount
    FROM current_lines GROUP BY invoice_id HAVING count(total_amount) = count(*)
), derived AS (
    SELECT *, CASE WHEN due_date - days BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
                   THEN due_date - days END AS derived_date
    FROM current_headers LEFT JOIN terms USING (canonical_vendor_id)
    LEFT JOIN billed USING (invoice_id)
)
SELECT invoice_id, canonical_vendor_id, coalesce(invoice_date, derived_date) AS invoice_date,
       due_date, period_start_date, period_end_date,
       coalesce(total_amount, derived_amount) AS total_amount,
       CASE WHEN derived.invoice_date IS NOT NULL THEN 'given'
            WHEN derived_date IS NOT NULL THEN 'repaired' ELSE 'missing' END AS date_status,
       CASE WHEN derived.total_amount IS NOT NULL THEN 'given'
            WHEN derived_amount IS NOT NULL THEN 'repaired' ELSE 'missing' END AS amount_status
FROM derived
