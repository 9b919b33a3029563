WITH bills AS (
    SELECT *, median(total_amount::DECIMAL(24, 4)) OVER vendor AS middle
    FROM current_headers WHERE canonical_vendor_id IS NOT NULL AND total_amount > 0
    WINDOW vendor AS (PARTITION BY canonical_vendor_id) QUALIFY count(*) OVER vendor >= 8
)
SELECT invoice_id, canonical_vendor_id, total_amount, middle::DOUBLE AS median_amount,
       deviation::DOUBLE AS median_deviation
FROM (SELECT *, median(abs(total_amount - middle)) OVER (PARTITION BY canonical_vendor_id) AS deviation
      FROM bills)
WHERE total_amount > 2 * middle AND total_amount > middle + 5 * deviation
