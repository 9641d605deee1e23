WITH ratings AS @current_ratings,
damped AS (
    SELECT business_id, count(*) AS n_ratings,
           (sum(stars) + 10 * (SELECT avg(stars) FROM ratings)) / (count(*) + 10) AS damped_stars
    FROM ratings
    GROUP BY business_id
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(damped_stars, 9) DESC, n_ratings DESC, business_id
       )::INTEGER AS place,
       business_id, n_ratings, damped_stars
FROM damped JOIN @current_categories USING (business_id)
QUALIFY place <= 10
