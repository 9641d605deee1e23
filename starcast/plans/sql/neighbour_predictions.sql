WITH ratings AS @current_ratings,
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM ratings GROUP BY ALL),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM ratings GROUP BY ALL),
adjustments AS (
    SELECT line_no, count(*) AS n,
           sum(similarity * (ratings.stars - business_mean)) / sum(similarity) AS adjustment
    FROM holdout_pairs AS asked
    JOIN @business_similarity AS near ON near.business_id = asked.business_id
    JOIN ratings ON ratings.user_id = asked.user_id AND ratings.business_id = neighbour_id
    JOIN business_means ON business_means.business_id = neighbour_id
    GROUP BY line_no
)
SELECT line_no, user_id, business_id, coalesce(n, 0)::INTEGER AS n_neighbours, base,
       CASE WHEN base IS NOT NULL THEN greatest(1, least(5, base + coalesce(adjustment, 0))) END
           AS prediction
FROM (
    SELECT *, coalesce(business_mean, user_mean, (SELECT avg(stars) FROM ratings)) AS base
    FROM holdout_pairs
    LEFT JOIN business_means USING (business_id)
    LEFT JOIN user_means USING (user_id)
    LEFT JOIN adjustments USING (line_no)
)
