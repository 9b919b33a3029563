-- The typed relations on which the SQL specifications of the queries are written.
WITH missing AS (
    -- The spellings that exports use for "no value".
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token
),
headers AS (WITH raw AS (FROM invoices) FROM ${typed_cells}),
lines AS (WITH raw AS (FROM invoice_lines) FROM ${typed_cells}),
current_headers AS (
    FROM headers WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY received_at DESC NULLS LAST, canonical_vendor_id DESC NULLS LAST,
                 invoice_date DESC NULLS LAST, due_date DESC NULLS LAST,
                 period_start_date DESC NULLS LAST, period_end_date DESC NULLS LAST,
                 total_amount DESC NULLS LAST) = 1
),
current_lines AS (
    FROM lines WHERE line_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_item_id
        ORDER BY received_at DESC NULLS LAST, invoice_id DESC NULLS LAST,
                 canonical_line_item_id DESC NULLS LAST, period_start_date DESC NULLS LAST,
                 period_end_date DESC NULLS LAST, total_amount DESC NULLS LAST,
                 description DESC NULLS LAST) = 1
)
