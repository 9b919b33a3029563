SELECT canonical_vendor_id, coalesce(first(number ORDER BY votes DESC, number), 0)::INT AS usual_day
FROM (SELECT canonical_vendor_id, day(invoice_date) AS number, count(invoice_date) AS votes
      FROM headers WHERE canonical_vendor_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
