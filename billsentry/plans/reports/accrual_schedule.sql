WITH months AS (
    SELECT *, (total_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
           period_end_date - period_start_date + 1 AS all_days,
           unnest(generate_series(date_trunc('month', period_start_date), period_end_date,
                                  INTERVAL 1 MONTH))::DATE AS period_start
    FROM ${billed_lines}
    WHERE canonical_vendor_id IS NOT NULL AND total_amount IS NOT NULL
      AND period_start_date <= period_end_date AND period_end_date - invoice_date > 90
),
running AS (
    SELECT *, least(last_day(period_start), period_end_date) - period_start_date + 1 AS days_so_far,
           sign(cents) * ((2 * abs(cents) * days_so_far + all_days) // (2 * all_days)) AS so_far
    FROM months
)
SELECT canonical_vendor_id, period_start, (sum(share)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS expense,
       count(*) AS line_count
FROM (SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY line_item_id ORDER BY period_start) AS share
      FROM running)
GROUP BY ALL
