WITH ratings AS @current_ratings,
pairs AS (
    SELECT own.business_id, other.business_id AS neighbour_id,
           round(corr(own.stars, other.stars), 9) AS similarity, count(*) AS co_raters
    FROM ratings AS own
    JOIN ratings AS other ON own.user_id = other.user_id AND own.business_id <> other.business_id
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(own.stars) < max(own.stars) AND min(other.stars) < max(other.stars)
)
SELECT business_id, neighbour_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY similarity DESC, co_raters DESC, neighbour_id
       )::INTEGER AS place,
       similarity, co_raters
FROM pairs
WHERE similarity > 0
QUALIFY place <= 20
