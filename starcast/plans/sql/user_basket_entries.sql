SELECT user_id, count(business_id) OVER (PARTITION BY user_id ORDER BY business_id) AS entry_no,
       business_id, stars, count(business_id) OVER (PARTITION BY user_id) AS basket_size
FROM (SELECT user_id FROM train_ratings UNION SELECT user_id FROM holdout_pairs)
LEFT JOIN @current_ratings USING (user_id)
