FROM ${vendor_calendar_day} WHERE day(period_start) = 1
