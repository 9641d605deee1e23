WITH once AS (
    SELECT DISTINCT ON (review_id) * REPLACE (CASE WHEN isfinite(stars) THEN stars END AS stars)
    FROM reviews
)
SELECT review_id,
       count(*) OVER by_user AS u_prior_n,
       avg(stars) OVER by_user AS u_prior_stars,
       coalesce(sum(useful) OVER by_user, 0)::BIGINT AS u_prior_useful,
       count(*) OVER by_business AS b_prior_n,
       avg(stars) OVER by_business AS b_prior_stars,
       coalesce(sum(useful) OVER by_business, 0)::BIGINT AS b_prior_useful
FROM once
WHERE posted_at IS NOT NULL
WINDOW by_user AS (
           PARTITION BY user_id ORDER BY epoch_us(posted_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_business AS (
           PARTITION BY business_id ORDER BY epoch_us(posted_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME
SELECT review_id FROM once WHERE posted_at IS NULL
