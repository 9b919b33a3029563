WITH first_run AS (SELECT DATE '2024-04-01')
SELECT *, false AS backfilled FROM ${earlier_feed}
WHERE alert_date NOT BETWEEN '2024-01-01' AND '2024-03-31'
UNION ALL
SELECT *, true FROM ${alert_feed} WHERE alert_date BETWEEN '2024-01-01' AND '2024-03-31'
