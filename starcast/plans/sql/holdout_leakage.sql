WITH evidence AS (
    SELECT user_id, business_id, stars, NULL AS review_id FROM train_ratings
    UNION ALL
    SELECT user_id, business_id, stars, review_id FROM reviews
)
SELECT line_no, user_id, business_id,
       count(*) FILTER (review_id IS NULL) AS train_rows,
       count(DISTINCT review_id) AS n_reviews,
       coalesce(bool_or(isfinite(asked.stars) AND asked.stars = evidence.stars), false) AS label_exposed
FROM holdout_pairs AS asked JOIN evidence USING (user_id, business_id)
GROUP BY ALL
