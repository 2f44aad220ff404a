SELECT * EXCLUDE (total, "percent") FROM {{findings}}
