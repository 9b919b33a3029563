WITH RECURSIVE passes AS (
    SELECT canonical_vendor_id, count(*) AS billed_months, list(spend) AS kept, 0 AS rounds
    FROM (SELECT canonical_vendor_id, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend
          FROM headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
          GROUP BY canonical_vendor_id, date_trunc('month', invoice_date))
    GROUP BY ALL
    UNION ALL
    SELECT canonical_vendor_id, billed_months, inside, rounds + 1
    FROM (SELECT *, list_filter(kept, lambda spend: abs(spend - mean) <= 2.7 * deviation) AS inside
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
    WHERE len(inside) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT canonical_vendor_id, billed_months::INT AS billed_months, len(kept)::INT AS kept_months, rounds,
       list_sum(kept)::DOUBLE / len(kept) AS baseline_spend, list_min(kept) AS low_spend,
       list_max(kept) AS high_spend
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY canonical_vendor_id)
