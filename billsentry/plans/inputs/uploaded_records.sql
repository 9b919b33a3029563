-- Every record of every upload, with its unquoted fields. The header is record 0.
SELECT upload_id, record_number, record,
       list_transform(
           regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM (
    SELECT upload_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_number
    FROM (
        SELECT upload_id,
               list_filter(
                   list_transform(
                       regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                                          '(?:"[^"]*"|[^"\n])+\n?'),
                       lambda r: regexp_replace(r, '\r?\n$', '')),
                   lambda r: r <> '') AS records
        FROM csv_uploads))
