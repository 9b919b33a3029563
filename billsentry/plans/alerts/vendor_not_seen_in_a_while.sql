SELECT invoice_date AS alert_date,
       'First new bill in ' || round(gap_days / 30, 2) || ' months from vendor ' || canonical_vendor_id
           AS alert_text,
       1 AS alert_type, 1 AS alert_location, invoice_id, canonical_vendor_id
FROM ${invoice_gaps} WHERE gap_days > 90
