SELECT * EXCLUDE (open_hours), cardinality(open_hours)::BIGINT AS hours_entries
FROM @delivered_businesses
