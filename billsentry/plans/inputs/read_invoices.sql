WITH raw AS (
    SELECT upload_id,
           fields[list_position(header, 'invoice_id')] AS invoice_id,
           fields[list_position(header, 'canonical_vendor_id')] AS canonical_vendor_id,
           fields[list_position(header, 'invoice_date')] AS invoice_date,
           fields[list_position(header, 'due_date')] AS due_date,
           fields[list_position(header, 'period_start_date')] AS period_start_date,
           fields[list_position(header, 'period_end_date')] AS period_end_date,
           fields[list_position(header, 'total_amount')] AS total_amount
    FROM ${accepted_records} WHERE file_name = 'invoice.csv' AND len(fields) <= len(header)
)
SELECT upload_id, invoice_id, canonical_vendor_id, invoice_date, due_date, period_start_date,
       period_end_date, total_amount
FROM ${typed_cells}
