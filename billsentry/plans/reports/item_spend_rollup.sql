SELECT CASE grouping(category, canonical_line_item_id) WHEN 0 THEN 'item' WHEN 1 THEN 'category'
            ELSE 'year' END AS rollup_level,
       invoice_year, category, canonical_line_item_id, count(*) AS line_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS spend,
       count(DISTINCT canonical_vendor_id) AS vendor_count
FROM (SELECT l.*, year(invoice_date)::INT AS invoice_year, coalesce(i.category, 'unknown') AS category
      FROM ${billed_lines} l LEFT JOIN ${typed_items} i USING (canonical_line_item_id))
WHERE invoice_year IS NOT NULL
GROUP BY invoice_year, ROLLUP (category, canonical_line_item_id)
