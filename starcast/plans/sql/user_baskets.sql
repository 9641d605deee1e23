SELECT user_id, count(business_id) AS basket_size,
       coalesce(list(business_id ORDER BY business_id) FILTER (rated.stars IS NOT NULL), [])
           AS business_ids,
       coalesce(list(rated.stars ORDER BY business_id) FILTER (rated.stars IS NOT NULL), []) AS stars
FROM (SELECT user_id FROM train_ratings UNION SELECT user_id FROM holdout_pairs)
LEFT JOIN @current_ratings AS rated USING (user_id)
GROUP BY user_id
