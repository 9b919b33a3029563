WITH bills AS (
    SELECT canonical_vendor_id, invoice_date, coalesce(received_at::DATE, '-infinity') AS arrival
    FROM headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
),
known AS (
    FROM bills JOIN ${vendor_calendar_month} USING (canonical_vendor_id)
    WHERE invoice_date < period_start AND arrival < period_start
      AND period_start <= (SELECT max(invoice_date) FROM bills)
),
expected AS (
    SELECT canonical_vendor_id, period_start FROM known
    WHERE invoice_date >= period_start - INTERVAL 3 MONTH
    GROUP BY ALL HAVING count(DISTINCT month(invoice_date)) = 3
),
usual AS (
    SELECT canonical_vendor_id, period_start, first(number ORDER BY votes DESC, number)::INT AS usual_day
    FROM (SELECT canonical_vendor_id, period_start, day(invoice_date) AS number, count(*) AS votes
          FROM known GROUP BY ALL)
    GROUP BY ALL
),
days AS (
    SELECT *, period_start + unnest(range(day(last_day(period_start))))::INT AS alert_date
    FROM expected JOIN usual USING (canonical_vendor_id, period_start)
)
SELECT canonical_vendor_id, period_start, usual_day, min(alert_date) AS first_alert_date,
       max(alert_date) AS last_alert_date, count(*)::INT AS alert_days
FROM days d
WHERE day(alert_date) > usual_day AND NOT EXISTS (
    FROM bills b WHERE b.canonical_vendor_id = d.canonical_vendor_id
      AND date_trunc('month', invoice_date) = period_start AND arrival <= alert_date)
GROUP BY ALL
