WITH raw AS (
    SELECT upload_id,
           fields[list_position(header, 'invoice_id')] AS invoice_id,
           fields[list_position(header, 'line_item_id')] AS line_item_id,
           fields[list_position(header, 'canonical_line_item_id')] AS canonical_line_item_id,
           fields[list_position(header, 'period_start_date')] AS period_start_date,
           fields[list_position(header, 'period_end_date')] AS period_end_date,
           fields[list_position(header, 'total_amount')] AS total_amount,
           fields[list_position(header, 'description')] AS description
    FROM ${accepted_records} WHERE file_name = 'line_item.csv' AND len(fields) <= len(header)
)
SELECT upload_id, invoice_id, line_item_id, canonical_line_item_id, period_start_date,
       period_end_date, total_amount, description
FROM ${typed_cells}
