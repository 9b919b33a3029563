WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM current_headers
),
parts AS (
    SELECT *, (total_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
           period_end_date - period_start_date + 1 AS all_days,
           least(period_end_date - month_end, all_days) AS days_left,
           sign(cents) * ((2 * abs(cents) * days_left + all_days) // (2 * all_days)) AS unused
    FROM current_headers JOIN month_ends ON invoice_date <= month_end AND month_end < period_end_date
    WHERE canonical_vendor_id IS NOT NULL AND total_amount IS NOT NULL
      AND period_start_date <= period_end_date
)
SELECT canonical_vendor_id, month_end, (sum(unused)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS balance,
       count(*) AS open_invoices
FROM parts GROUP BY ALL
