-- The catalogue of canonical items, typed.
SELECT canonical_line_item_id,
       CASE WHEN item_name NOT IN (FROM missing) THEN item_name END AS item_name,
       CASE WHEN category NOT IN (FROM missing) THEN category END AS category
FROM canonical_line_items
