SELECT user_id, category, count(*) AS n_ratings, avg(stars) AS mean_stars,
       count(*) OVER (PARTITION BY user_id) AS n_categories
FROM @current_ratings JOIN @current_categories USING (business_id)
GROUP BY user_id, category
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
