WITH running AS (
    SELECT canonical_vendor_id, d.day, period_start,
           coalesce(sum(total_amount) FILTER (invoice_date >= period_start), 0)::DECIMAL(28, 2) AS mtd,
           coalesce(sum(total_amount), 0) AS year_spend
    FROM (SELECT DISTINCT canonical_vendor_id, invoice_date AS day,
                          date_trunc('month', invoice_date)::DATE AS period_start FROM headers) d
    JOIN headers USING (canonical_vendor_id)
    WHERE invoice_date BETWEEN period_start - INTERVAL 11 MONTH AND d.day
      AND period_start >= (SELECT start + INTERVAL 11 MONTH FROM ${calendar_span})
    GROUP BY ALL
),
assessed AS (
    SELECT *, mtd >= 100 AND mtd < 1000 AND 12 * mtd > 5 * year_spend
              OR mtd > 1000 AND mtd < 10000 AND 12 * mtd > 2 * year_spend
              OR mtd > 10000 AND 24 * mtd > year_spend AS trips
    FROM running
)
SELECT canonical_vendor_id, period_start, min(day) FILTER (trips) AS crossing_date,
       arg_min(mtd, day) FILTER (trips) AS mtd_spend, arg_max(mtd, day) AS month_spend,
       arg_max(trips, day) AS holds_at_month_end
FROM assessed GROUP BY ALL HAVING bool_or(trips)
