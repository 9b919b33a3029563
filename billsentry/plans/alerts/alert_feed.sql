SELECT * EXCLUDE (rule) FROM ${alerts_by_rule}
