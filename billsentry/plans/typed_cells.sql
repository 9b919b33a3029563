-- The relation "raw" with its text, date and amount cells typed.
SELECT
    CASE WHEN NOT list_contains(tokens, COLUMNS('^(?:invoice|.*vendor|.*item)_id$|^description$'))
         THEN COLUMNS('^(?:invoice|.*vendor|.*item)_id$|^description$') END AS "\0",
    CASE WHEN regexp_full_match(COLUMNS('^.*_date$'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND try_cast(COLUMNS('^.*_date$') AS DATE) BETWEEN '1677-09-22' AND '2262-04-11'
         THEN try_cast(COLUMNS('^.*_date$') AS DATE) END AS "\0",
    CASE WHEN regexp_full_match(total_amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(round(try_cast(trim(total_amount) AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))
    END AS total_amount,
    COLUMNS('_at$|^correction_id$|^voided$|^upload_id$|^row_no$|^tokens$')
FROM (SELECT *, (SELECT list(token) FROM missing) AS tokens FROM raw)
