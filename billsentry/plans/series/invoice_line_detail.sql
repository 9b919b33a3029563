SELECT invoice_id, canonical_vendor_id, invoice_date, line_item_id, canonical_line_item_id,
       h.period_end_date AS header_end_date, l.period_end_date AS line_end_date,
       greatest(h.period_end_date, l.period_end_date) AS later_end_date,
       (later_end_date - invoice_date)::INT AS days_ahead
FROM headers h LEFT JOIN lines l USING (invoice_id)
