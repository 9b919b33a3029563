SELECT as_of_date, count(invoice_id) AS open_invoices,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(total_amount) FILTER (due_date <= as_of_date + 6), 0)::DECIMAL(28, 2)
           AS due_in_week_amount
FROM (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS as_of_date
      FROM current_headers)
LEFT JOIN current_headers ON invoice_date <= as_of_date AND as_of_date <= due_date
GROUP BY ALL
