WITH slots AS (
    SELECT business_id,
           unnest(CASE WHEN cardinality(time_slots) > 0 THEN map_keys(time_slots) ELSE [NULL] END) AS slot,
           unnest([coalesce(n, 0) FOR n IN map_values(time_slots)]) AS visits
    FROM (SELECT DISTINCT ON (business_id) * FROM checkins ORDER BY line_no DESC)
)
SELECT business_id, count(slot) AS n_slots, coalesce(sum(visits), 0)::BIGINT AS total_visits,
       coalesce(avg(visits), 0) AS mean_visits,
       first(slot ORDER BY visits DESC, slot) AS peak_slot, max(visits) AS peak_visits
FROM slots
GROUP BY business_id
