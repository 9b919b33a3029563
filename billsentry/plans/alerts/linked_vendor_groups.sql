WITH RECURSIVE edges AS (
    SELECT canonical_vendor_id AS id, same_as_vendor_id AS other FROM vendor_links
    UNION SELECT same_as_vendor_id, canonical_vendor_id FROM vendor_links
),
reachable AS (
    SELECT id, id AS origin
    FROM (SELECT id FROM edges UNION SELECT canonical_vendor_id FROM invoices)
    WHERE id NOT IN (FROM missing)
    UNION
    SELECT other, origin FROM reachable JOIN edges USING (id)
    WHERE other > origin AND other NOT IN (FROM missing)
)
SELECT id AS canonical_vendor_id, min(origin) AS group_vendor_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable GROUP BY id
