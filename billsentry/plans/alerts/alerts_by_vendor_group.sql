WITH grouped AS (
    SELECT h.* REPLACE (group_vendor_id AS canonical_vendor_id)
    FROM headers h LEFT JOIN ${linked_vendor_groups} g USING (canonical_vendor_id)
)
FROM (WITH headers AS (FROM grouped) FROM ${alert_feed})
