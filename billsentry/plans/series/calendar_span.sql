-- The first and last day of the calendar.
SELECT date_trunc('month', min(invoice_date))::DATE AS start, last_day(max(invoice_date)) + 1 AS horizon
FROM headers
