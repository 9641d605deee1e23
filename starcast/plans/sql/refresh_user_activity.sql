SELECT user_id,
       count(*) FILTER (kind = 'tip') AS u_tip,
       count(*) FILTER (kind = 'review') AS u_reviews,
       coalesce(sum(useful), 0)::BIGINT AS u_useful_sum,
       coalesce(avg(coalesce(useful, 0)) FILTER (kind = 'review'), 0) AS u_useful_avg,
       coalesce(sum(funny), 0)::BIGINT AS u_funny_sum,
       coalesce(avg(coalesce(funny, 0)) FILTER (kind = 'review'), 0) AS u_funny_avg,
       coalesce(sum(cool), 0)::BIGINT AS u_cool_sum,
       coalesce(avg(coalesce(cool, 0)) FILTER (kind = 'review'), 0) AS u_cool_avg
FROM (SELECT user_id FROM user_profiles UNION SELECT user_id FROM @load_users_json)
LEFT JOIN (FROM @stored_activity UNION ALL BY NAME FROM @load_activity_json) USING (user_id)
GROUP BY user_id
