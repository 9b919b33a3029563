SELECT line_item_id, count(*) AS mapped_rows,
       count(DISTINCT canonical_line_item_id) AS canonical_count,
       first(canonical_line_item_id ORDER BY received_at NULLS FIRST, canonical_line_item_id)
           AS first_canonical_id,
       last(canonical_line_item_id ORDER BY received_at NULLS FIRST, canonical_line_item_id)
           AS last_canonical_id
FROM lines WHERE line_item_id IS NOT NULL AND canonical_line_item_id IS NOT NULL
GROUP BY line_item_id HAVING canonical_count > 1
