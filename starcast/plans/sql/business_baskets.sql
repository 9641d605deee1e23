SELECT business_id, count(user_id) OVER (PARTITION BY business_id ORDER BY user_id) AS entry_no,
       user_id, stars, count(user_id) OVER (PARTITION BY business_id) AS basket_size
FROM (SELECT business_id FROM train_ratings UNION SELECT business_id FROM holdout_pairs)
LEFT JOIN @current_ratings USING (business_id)
