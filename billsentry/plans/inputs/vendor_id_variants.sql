SELECT canonical_vendor_id,
       first(canonical_vendor_id) OVER (
           PARTITION BY translate(trim(canonical_vendor_id, ' '),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, canonical_vendor_id) AS same_as_vendor_id,
       count(*) AS invoice_rows
FROM headers WHERE canonical_vendor_id IS NOT NULL
GROUP BY canonical_vendor_id
QUALIFY canonical_vendor_id <> same_as_vendor_id
