SELECT line_no, business_id,
       unnest(CASE WHEN cardinality(time_slots) > 0 THEN map_keys(time_slots) ELSE [NULL] END) AS slot,
       unnest(map_values(time_slots)) AS visits
FROM @delivered_checkins
