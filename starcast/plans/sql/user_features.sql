WITH activity AS (
    SELECT user_id, count(*) FILTER (kind = 'tip') AS u_tip,
           coalesce(sum(useful), 0)::BIGINT AS u_useful_sum,
           coalesce(avg(coalesce(useful, 0)) FILTER (kind = 'review'), 0) AS u_useful_avg,
           coalesce(sum(funny), 0)::BIGINT AS u_funny_sum,
           coalesce(avg(coalesce(funny, 0)) FILTER (kind = 'review'), 0) AS u_funny_avg,
           coalesce(sum(cool), 0)::BIGINT AS u_cool_sum,
           coalesce(avg(coalesce(cool, 0)) FILTER (kind = 'review'), 0) AS u_cool_avg
    FROM (SELECT DISTINCT user_id FROM user_profiles) LEFT JOIN @stored_activity USING (user_id)
    GROUP BY user_id
)
SELECT user_id, u_star, u_rate_num, activity.* EXCLUDE (user_id),
       profile.* EXCLUDE (user_id, line_no, n_versions, u_star, u_rate_num)
FROM @stream_latest_user_profiles AS profile JOIN activity USING (user_id)
