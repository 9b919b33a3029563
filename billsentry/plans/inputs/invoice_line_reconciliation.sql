SELECT coalesce(h.invoice_id, l.invoice_id) AS invoice_id, h.total_amount AS header_amount,
       count(line_item_id) AS line_count, sum(l.total_amount)::DECIMAL(28, 2) AS line_amount,
       (header_amount - line_amount)::DECIMAL(28, 2) AS difference,
       CASE WHEN h.invoice_id IS NULL THEN 'no_header'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN header_amount IS NULL OR bool_or(l.total_amount IS NULL) THEN 'unreadable'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM current_headers h FULL JOIN current_lines l ON l.invoice_id = h.invoice_id
WHERE coalesce(h.invoice_id, l.invoice_id) IS NOT NULL
GROUP BY h.invoice_id, l.invoice_id, h.total_amount
