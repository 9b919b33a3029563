-- The way through CSV files must change nothing.
FROM ${numbered_alerts}
