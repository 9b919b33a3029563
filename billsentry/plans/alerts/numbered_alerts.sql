SELECT * EXCLUDE (rule),
       row_number() OVER (
           ORDER BY rule, canonical_vendor_id NULLS LAST, alert_date, invoice_id NULLS LAST) - 1 AS alert_id
FROM ${alerts_by_rule}
