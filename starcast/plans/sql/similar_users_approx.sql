WITH baskets AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM @current_ratings
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM baskets AS a JOIN baskets AS b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
