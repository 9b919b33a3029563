SELECT *, CASE WHEN count(*) OVER year = 12 THEN (sum(spend) OVER year)::DOUBLE / 12 END AS avg_spend
FROM ${monthly_spend}
WINDOW year AS (PARTITION BY canonical_vendor_id ORDER BY period_start ROWS 11 PRECEDING)
