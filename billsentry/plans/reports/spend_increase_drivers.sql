WITH changes AS (
    SELECT canonical_vendor_id, alert_date, canonical_line_item_id,
           coalesce(sum(total_amount) FILTER (invoice_date >= alert_date), 0)::DECIMAL(28, 2) AS item_spend,
           coalesce(sum(total_amount) FILTER (invoice_date < alert_date), 0)::DECIMAL(28, 2) AS previous_spend
    FROM ${large_month_increase_mtd} JOIN ${billed_lines} USING (canonical_vendor_id)
    WHERE canonical_line_item_id IS NOT NULL
      AND invoice_date BETWEEN alert_date - INTERVAL 1 MONTH AND last_day(alert_date)
    GROUP BY ALL
)
SELECT canonical_vendor_id, alert_date,
       (row_number() OVER (PARTITION BY canonical_vendor_id, alert_date
                           ORDER BY item_spend - previous_spend DESC, canonical_line_item_id))::INT
           AS driver_rank,
       canonical_line_item_id, item_name, item_spend, previous_spend,
       (item_spend - previous_spend)::DECIMAL(28, 2) AS increase
FROM changes LEFT JOIN ${typed_items} USING (canonical_line_item_id)
WHERE item_spend > previous_spend QUALIFY driver_rank <= 3
