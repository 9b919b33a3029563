WITH days AS ${billing_days},
counts AS (
    SELECT period_start,
           (SELECT count(*) FROM days
            WHERE since_previous IS NULL AND date_trunc('month', invoice_date) = period_start) AS new_vendors,
           (SELECT count(*) FROM days
            WHERE since_previous > 90 AND date_trunc('month', invoice_date) = period_start)
               AS returning_vendors,
           (SELECT count(*) FROM days
            WHERE coalesce(until_next > 90, true) AND invoice_date + 91 <= latest
              AND date_trunc('month', invoice_date + 91) = period_start) AS lapsed_vendors
    FROM (SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date),
                                        INTERVAL 1 MONTH))::DATE AS period_start,
                 max(invoice_date) AS latest
          FROM days)
)
SELECT *, (sum(new_vendors + returning_vendors - lapsed_vendors) OVER (ORDER BY period_start))::BIGINT
              AS active_vendors
FROM counts
