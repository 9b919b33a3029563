SELECT canonical_vendor_id, day::DATE AS period_start
FROM (SELECT DISTINCT canonical_vendor_id FROM headers WHERE canonical_vendor_id IS NOT NULL),
     (SELECT unnest(generate_series(start, horizon, INTERVAL 1 DAY)) AS day FROM ${calendar_span})
