FROM ${vendor_calendar_month} WHERE month(period_start) IN (1, 4, 7, 10)
