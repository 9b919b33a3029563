SELECT received_at::DATE - back::INT AS week_start, count(*) AS arrivals,
       count(*) FILTER (delay IS NULL) AS undated, count(*) FILTER (delay > 30) AS late_rows,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (SELECT received_at, received_at::DATE - invoice_date AS delay FROM headers), range(7) days(back)
WHERE received_at IS NOT NULL GROUP BY ALL
