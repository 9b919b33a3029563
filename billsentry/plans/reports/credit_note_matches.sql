WITH entries AS (
    SELECT *, abs(total_amount) AS size, row_number() OVER in_order AS place,
           sum(sign(total_amount)) OVER in_order AS balance
    FROM current_headers
    WHERE total_amount <> 0 AND canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY canonical_vendor_id, abs(total_amount)
                        ORDER BY invoice_date, total_amount < 0, invoice_id)
)
-- Like brackets: a credit closes the latest bill since which bills and credits have evened out.
SELECT c.invoice_id, c.canonical_vendor_id, c.invoice_date, c.total_amount,
       b.invoice_id AS reversed_invoice_id, b.invoice_date AS reversed_invoice_date
FROM entries c
LEFT JOIN entries b
  ON b.canonical_vendor_id = c.canonical_vendor_id AND b.total_amount = c.size
 AND b.place < c.place AND b.balance = c.balance + 1
WHERE c.total_amount < 0
QUALIFY row_number() OVER (PARTITION BY c.invoice_id ORDER BY b.place DESC) = 1
