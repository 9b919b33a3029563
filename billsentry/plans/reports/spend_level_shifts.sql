WITH billed AS (
    SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS period_start,
           coalesce(sum(total_amount), 0) AS spend
    FROM current_headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT canonical_vendor_id, period_start, lead(spend, 3) OVER in_order IS NULL AS is_recent,
           spend::VARCHAR::DOUBLE / coalesce(
               date_diff('month', lag(period_start) OVER in_order, period_start),
               date_diff('month', period_start, lead(period_start) OVER in_order)) AS rate
    FROM billed WINDOW in_order AS (PARTITION BY canonical_vendor_id ORDER BY period_start)
),
splits AS (
    -- The test statistic by its definition: every month since the split against every one before.
    SELECT canonical_vendor_id, split.period_start AS shift_month,
           sum(sign(since.rate - earlier.rate)) AS rise
    FROM months split
    JOIN months earlier USING (canonical_vendor_id)
    JOIN months since USING (canonical_vendor_id)
    WHERE earlier.period_start < split.period_start AND since.period_start >= split.period_start
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY canonical_vendor_id ORDER BY abs(rise) DESC, shift_month) = 1
)
SELECT canonical_vendor_id, shift_month, if(rise > 0, 'up', 'down') AS direction,
       2 * exp(-6 * pow(rise, 2) / (pow(count(*), 3) + pow(count(*), 2))) AS p_value,
       count(*) FILTER (period_start < shift_month) AS months_before,
       count(*) FILTER (period_start >= shift_month) AS months_since,
       median(rate) FILTER (period_start < shift_month) AS median_before,
       median(rate) FILTER (period_start >= shift_month) AS median_since
FROM months JOIN splits USING (canonical_vendor_id)
GROUP BY canonical_vendor_id, shift_month, rise
HAVING p_value < 0.05
   AND sign(rise) * (median_since - median_before)
       > 0.15 * greatest(abs(median_before), abs(median_since))
   AND sign(rise) * (median(rate) FILTER (is_recent) - (median_before + median_since) / 2) > 0
