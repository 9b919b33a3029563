WITH records AS ${uploaded_records},
files AS (
    SELECT u.*, h.fields AS header,
           CASE file_name
               WHEN 'invoice.csv' THEN ['invoice_id', 'canonical_vendor_id', 'invoice_date', 'due_date',
                                        'period_start_date', 'period_end_date', 'total_amount']
               WHEN 'line_item.csv' THEN ['invoice_id', 'period_start_date', 'period_end_date']
           END AS needed,
           list_sort(list_filter(needed, lambda name: NOT list_contains(h.fields, name))) AS absent,
           CASE WHEN needed IS NULL THEN 'unknown_name' WHEN h.fields IS NULL THEN 'empty'
                WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM csv_uploads u LEFT JOIN records h ON h.upload_id = u.upload_id AND h.record_number = 0
),
counts AS (
    SELECT upload_id, count(*) - 1 AS records,
           count(*) FILTER (len(fields) < len(header)) AS short_records,
           count(*) FILTER (len(fields) > len(header)) AS long_records
    FROM files JOIN records USING (upload_id) WHERE needed IS NOT NULL GROUP BY upload_id
)
SELECT upload_id, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS absent_columns,
       counts.records, short_records, long_records,
       CASE WHEN file_text IS NULL THEN upload_id
            ELSE min(upload_id) OVER (PARTITION BY file_name, file_text) END AS first_upload_id
FROM files LEFT JOIN counts USING (upload_id)
