-- The feed of the rows received before the day in the relation "first_run".
WITH early_headers AS (FROM headers WHERE coalesce(received_at < (FROM first_run), true)),
early_lines AS (FROM lines WHERE coalesce(received_at < (FROM first_run), true))
FROM (WITH headers AS (FROM early_headers), lines AS (FROM early_lines) FROM ${alert_feed})
