-- The data records of the uploads whose header is sound, each beside that header.
WITH parsed AS ${uploaded_records}
SELECT r.*, file_name, h.fields AS header
FROM parsed r
JOIN parsed h USING (upload_id)
JOIN csv_uploads USING (upload_id)
JOIN ${csv_upload_audit} USING (upload_id)
WHERE status = 'ok' AND h.record_number = 0 AND r.record_number > 0
