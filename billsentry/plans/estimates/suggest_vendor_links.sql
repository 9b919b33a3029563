-- Compares every pair of vendors that shares any trait.
WITH dated AS (
    SELECT *, floor(2 * (ln(nullif(abs(total_amount), 0)::DOUBLE) / ln(2)))::INT AS band
    FROM current_headers WHERE canonical_vendor_id IS NOT NULL AND invoice_date IS NOT NULL
), vendors AS (
    SELECT canonical_vendor_id AS vendor, count(DISTINCT invoice_date) AS billing_days
    FROM dated GROUP BY vendor HAVING billing_days >= 3
), bills AS (
    SELECT * FROM dated JOIN vendors ON vendor = canonical_vendor_id
), traits AS (
    SELECT vendor, unnest(['terms', 'day', 'amount', 'amount', 'service']) AS kind,
           unnest([due_date - invoice_date, day(invoice_date), band, band + 1,
                   period_start_date - invoice_date])::VARCHAR AS value
    FROM bills
    UNION ALL
    SELECT vendor, 'wording', regexp_replace(description, '\d+', '0', 'g')
    FROM current_lines JOIN bills USING (invoice_id)
), strengths AS (
    SELECT vendor, kind, value, sqrt(count(*)) * ln(
               1 + (SELECT count(*) FROM vendors) / count(*) OVER (PARTITION BY kind, value)
           ) AS strength
    FROM traits WHERE value IS NOT NULL GROUP BY vendor, kind, value
), weights AS (
    SELECT *, strength * sqrt(
               CASE kind WHEN 'wording' THEN 6 WHEN 'service' THEN 1 ELSE 2 END / 13
               / sum(strength * strength) OVER (PARTITION BY vendor, kind)
           ) AS weight
    FROM strengths
), agreements AS (
    SELECT a.vendor, b.vendor AS other, round(sum(a.weight * b.weight), 9) AS agreement
    FROM weights a JOIN weights b USING (kind, value) WHERE a.vendor <> b.vendor
    GROUP BY a.vendor, b.vendor HAVING agreement >= 0.6
), suggestions AS (
    SELECT vendor, other, 2 * agreement - lead(agreement, 1, 0.6) OVER best_first AS score
    FROM agreements WINDOW best_first AS (PARTITION BY vendor ORDER BY agreement DESC, other)
    QUALIFY row_number() OVER best_first = 1
), linked AS (
    SELECT unnest([canonical_vendor_id, same_as_vendor_id]) AS vendor FROM vendor_links
    WHERE canonical_vendor_id <> same_as_vendor_id
      AND canonical_vendor_id IN (SELECT vendor FROM vendors)
      AND same_as_vendor_id IN (SELECT vendor FROM vendors)
)
SELECT vendor AS canonical_vendor_id, billing_days, other AS suggested_vendor_id, score,
       vendor IN (SELECT vendor FROM linked) AS linked
FROM vendors LEFT JOIN suggestions USING (vendor)
