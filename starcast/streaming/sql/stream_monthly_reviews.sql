SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start, count(*) AS n_reviews,
       avg(stars) FILTER (isfinite(stars)) AS mean_stars,
       coalesce(sum(useful), 0)::BIGINT AS useful_sum,
       coalesce(sum(funny), 0)::BIGINT AS funny_sum,
       coalesce(sum(cool), 0)::BIGINT AS cool_sum
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
WHERE posted_at IS NOT NULL
GROUP BY ALL
