WITH delays AS (
    SELECT date_trunc('month', invoice_date)::DATE AS period_start, total_amount,
           greatest(date_diff('month', invoice_date, received_at::DATE), 0)::INT AS months_later
    FROM headers WHERE invoice_date IS NOT NULL
)
SELECT DISTINCT period_start, months_later, count(*) OVER so_far AS arrived_rows,
       count(*) OVER so_far / count(*) OVER (PARTITION BY period_start) AS arrived_share,
       coalesce(sum(total_amount) OVER so_far, 0)::DECIMAL(28, 2) AS arrived_spend
FROM delays
WINDOW so_far AS (PARTITION BY period_start ORDER BY months_later)
