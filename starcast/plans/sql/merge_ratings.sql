SELECT user_id, business_id, coalesce(delivered.stars, stored.stars) AS stars,
       stored.stars AS previous_stars,
       CASE WHEN stored.stars IS NULL THEN 'inserted'
            WHEN delivered.stars IS NULL THEN 'kept'
            WHEN delivered.stars = stored.stars THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM @current_ratings AS stored
FULL JOIN @stream_ingest_ratings AS delivered USING (user_id, business_id)
