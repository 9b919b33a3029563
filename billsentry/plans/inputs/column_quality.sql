-- The profile of each text column of the relation "raw", whose rows are numbered in row_no.
WITH cells AS (
    FROM (SELECT * EXCLUDE (received_at) FROM raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
typed_values AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, received_at, tokens))::VARCHAR FROM ${typed_cells})
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR cell IN (FROM missing)) AS missing,
       count(*) FILTER (cell NOT IN (FROM missing) AND typed IS NULL) AS invalid,
       count(DISTINCT typed) AS distinct_values,
       (min(typed) FILTER (ends_with(column_name, '_date')))::DATE AS earliest,
       (max(typed) FILTER (ends_with(column_name, '_date')))::DATE AS latest
FROM cells JOIN typed_values USING (row_no, column_name) GROUP BY column_name
