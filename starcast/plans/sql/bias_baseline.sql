-- Odd steps refit the businesses from the users' biases, even steps the users from theirs.
WITH RECURSIVE ratings AS (SELECT *, avg(stars) OVER () AS global_mean FROM @current_ratings),
ends AS (
    SELECT 0 AS parity, user_id AS known_id, business_id AS fitted_id, stars - global_mean AS excess
    FROM ratings
    UNION ALL
    SELECT 1, business_id, user_id, stars - global_mean FROM ratings
),
steps AS (
    SELECT DISTINCT 0 AS step, user_id AS entity_id, 0::BIGINT AS n_ratings, 0::DOUBLE AS bias
    FROM ratings
    UNION ALL
    SELECT step + 1, fitted_id, count(*), sum(excess - bias) / (count(*) + 3)
    FROM steps JOIN ends ON parity = step % 2 AND known_id = entity_id
    WHERE step < 20
    GROUP BY step, fitted_id
)
SELECT if(step = 20, 'user', 'business') AS side, entity_id, n_ratings, bias,
       (SELECT any_value(global_mean) FROM ratings) AS global_mean
FROM steps
WHERE step >= 19
