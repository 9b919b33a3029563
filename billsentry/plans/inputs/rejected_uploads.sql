SELECT upload_id, file_name, NULL::INT AS record_number, status AS reason, absent_columns AS detail
FROM csv_uploads JOIN ${csv_upload_audit} USING (upload_id) WHERE status <> 'ok'
UNION ALL
SELECT upload_id, file_name, record_number::INT, 'too_many_fields', record
FROM ${accepted_records} WHERE len(fields) > len(header)
