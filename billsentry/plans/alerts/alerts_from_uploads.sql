WITH headers AS ${read_invoices}, lines AS ${read_line_items}
FROM ${numbered_alerts}
