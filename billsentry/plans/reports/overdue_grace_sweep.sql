SELECT grain, grace_days, sum(alert_days - grace_days)::BIGINT AS alerts, count(*) AS episodes,
       count(*) FILTER (outcome = 'late') AS false_alarms,
       count(DISTINCT canonical_vendor_id) AS vendor_count
FROM ${overdue_episodes}
JOIN (SELECT unnest([0, 3, 7, 14, 30]) AS grace_days) ON alert_days > grace_days
GROUP BY ALL
