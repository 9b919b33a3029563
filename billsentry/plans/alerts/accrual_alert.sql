SELECT invoice_date AS alert_date,
       'Line items from vendor ' || coalesce(canonical_vendor_id, 'nan')
           || ' in this invoice cover future periods (through ' || latest_period_end_date || ')'
           AS alert_text,
       2 AS alert_type, 1 AS alert_location, invoice_id, canonical_vendor_id
FROM headers JOIN ${latest_period_end} USING (invoice_id)
WHERE latest_period_end_date - invoice_date > 90
