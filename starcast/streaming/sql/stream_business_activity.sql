SELECT business_id,
       count(*) FILTER (kind = 'tip') AS b_tip,
       count(*) FILTER (kind = 'photo') AS b_photo,
       count(*) FILTER (kind = 'review') AS b_reviews,
       coalesce(sum(useful), 0)::BIGINT AS b_useful_sum,
       coalesce(avg(coalesce(useful, 0)) FILTER (kind = 'review'), 0) AS b_useful_avg,
       coalesce(sum(funny), 0)::BIGINT AS b_funny_sum,
       coalesce(avg(coalesce(funny, 0)) FILTER (kind = 'review'), 0) AS b_funny_avg,
       coalesce(sum(cool), 0)::BIGINT AS b_cool_sum,
       coalesce(avg(coalesce(cool, 0)) FILTER (kind = 'review'), 0) AS b_cool_avg
FROM @stored_activity
GROUP BY business_id
