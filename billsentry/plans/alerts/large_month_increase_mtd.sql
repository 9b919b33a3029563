WITH windows AS (
    SELECT *, sum(spend) OVER year AS year_spend
    FROM ${monthly_spend}
    WINDOW year AS (PARTITION BY canonical_vendor_id ORDER BY period_start ROWS 11 PRECEDING)
    QUALIFY count(*) OVER year = 12
),
fired AS (
    -- The percentage in hundredths is dividend / divisor, rounded half to even.
    SELECT *, (spend * 100)::HUGEINT * 120000 AS dividend,
           nullif(abs(year_spend * 100)::HUGEINT, 0) AS divisor,
           (2 * dividend + divisor) // (2 * divisor) AS half_up,
           half_up - (2 * (dividend % divisor) = divisor AND half_up % 2 = 1)::INT AS hundredths
    FROM windows
    WHERE spend >= 100 AND spend < 1000 AND 12 * spend > 5 * year_spend
       OR spend > 1000 AND spend < 10000 AND 12 * spend > 2 * year_spend
       OR spend > 10000 AND 24 * spend > year_spend
)
SELECT period_start AS alert_date,
       'Monthly spend with ' || canonical_vendor_id || ' is $' || regexp_replace(spend::VARCHAR, '0$', '')
           || ' (' || coalesce(regexp_replace(
               ((sign(year_spend) * hundredths)::DECIMAL(34, 0) * 0.01)::VARCHAR, '0$', ''), 'inf')
           || '%) higher than average.' AS alert_text,
       3 AS alert_type, 2 AS alert_location, NULL::VARCHAR AS invoice_id, canonical_vendor_id
FROM fired
