SELECT invoice_id, line_item_id, canonical_line_item_id, period_start_date, period_end_date,
       total_amount, description
FROM lines
