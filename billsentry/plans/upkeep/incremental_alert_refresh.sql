WITH first_run AS (SELECT DATE '2024-07-01')
SELECT *, CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'withdrawn'
               ELSE 'kept' END AS status
FROM (
    SELECT * EXCLUDE (run), count(*) FILTER (run = 1) AS copies_before,
           count(*) FILTER (run = 2) AS copies_after
    FROM (SELECT *, 1 AS run FROM ${earlier_feed} UNION ALL SELECT *, 2 FROM ${alert_feed})
    GROUP BY ALL)
