WITH last_checkin AS (
    SELECT business_id, list_sum(map_values(time_slots)) AS visits, cardinality(time_slots) AS slots
    FROM (SELECT 1 AS age, * FROM checkins UNION ALL SELECT 0, * FROM @delivered_checkins)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY age, line_no DESC) = 1
)
SELECT business_id,
       coalesce(any_value(visits), 0)::BIGINT AS b_checkin_sum,
       coalesce(any_value(visits / slots), 0) AS b_checkin_avg,
       count(*) FILTER (kind = 'tip') AS b_tip,
       count(*) FILTER (kind = 'photo') AS b_photo,
       count(*) FILTER (kind = 'review') AS b_reviews,
       coalesce(sum(useful), 0)::BIGINT AS b_useful_sum,
       coalesce(avg(coalesce(useful, 0)) FILTER (kind = 'review'), 0) AS b_useful_avg,
       coalesce(sum(funny), 0)::BIGINT AS b_funny_sum,
       coalesce(avg(coalesce(funny, 0)) FILTER (kind = 'review'), 0) AS b_funny_avg,
       coalesce(sum(cool), 0)::BIGINT AS b_cool_sum,
       coalesce(avg(coalesce(cool, 0)) FILTER (kind = 'review'), 0) AS b_cool_avg
FROM (SELECT business_id FROM businesses UNION SELECT business_id FROM @delivered_businesses)
LEFT JOIN last_checkin USING (business_id)
LEFT JOIN (FROM @stored_activity UNION ALL BY NAME FROM @load_activity_json) USING (business_id)
GROUP BY business_id
