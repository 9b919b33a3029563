WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY spend DESC, canonical_vendor_id) AS place,
           spend::DOUBLE / (sum(spend) OVER (PARTITION BY period_start))::DOUBLE AS spend_share
    FROM (SELECT date_trunc('quarter', invoice_date)::DATE AS period_start, canonical_vendor_id,
                 sum(total_amount)::DECIMAL(28, 2) AS spend
          FROM current_headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
          GROUP BY ALL)
    WHERE spend > 0
)
SELECT r.period_start, r.place::INT AS spend_rank, r.canonical_vendor_id, r.spend, r.spend_share,
       p.place AS previous_rank
FROM ranked r
LEFT JOIN ranked p
  ON p.canonical_vendor_id = r.canonical_vendor_id AND p.period_start = r.period_start - INTERVAL 3 MONTH
WHERE r.place <= 10
