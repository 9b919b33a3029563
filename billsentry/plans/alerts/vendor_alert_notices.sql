WITH RECURSIVE feed AS MATERIALIZED (FROM ${alert_feed}),
notices AS (
    SELECT canonical_vendor_id AS vendor, min(alert_date) AS notice_date, DATE '0001-01-01' AS previous
    FROM feed GROUP BY 1
    UNION ALL
    SELECT vendor, greatest(min(alert_date), notice_date + 7), notice_date
    FROM notices JOIN feed
      ON canonical_vendor_id IS NOT DISTINCT FROM vendor AND alert_date > notice_date
    GROUP BY vendor, notice_date
)
SELECT canonical_vendor_id, notice_date, count(*) AS alerts,
       min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date,
       array_to_string(list_sort(list(DISTINCT alert_type)), ',') AS alert_types
FROM notices JOIN feed
  ON canonical_vendor_id IS NOT DISTINCT FROM vendor
 AND alert_date > previous AND alert_date <= notice_date
GROUP BY 1, 2
