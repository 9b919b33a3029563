WITH assessed AS (
    SELECT *, sum(spend) OVER year AS year_spend,
           CASE WHEN spend >= 100 AND spend < 1000 THEN 0
                WHEN spend > 1000 AND spend < 10000 THEN 1000
                WHEN spend > 10000 THEN 10000 END::DECIMAL(18, 2) AS tier_above
    FROM ${monthly_spend}
    WINDOW year AS (PARTITION BY canonical_vendor_id ORDER BY period_start ROWS 11 PRECEDING)
    QUALIFY count(*) OVER year = 12
)
SELECT tier_above, multiple, count(*) AS assessed_months,
       count(*) FILTER (12 * spend > multiple * year_spend) AS alerts,
       count(DISTINCT canonical_vendor_id) FILTER (12 * spend > multiple * year_spend) AS vendor_count
FROM (SELECT *, unnest([0.5, 1, 1.5, 2, 3, 5, 8]::DECIMAL(6, 2)[]) AS multiple FROM assessed)
WHERE tier_above IS NOT NULL
GROUP BY ALL
