SELECT table_name, side, entity_id, count(*) AS n_rows
FROM (
    SELECT 'checkins' AS table_name, 'business' AS side, business_id AS entity_id FROM checkins
    UNION ALL SELECT 'tips', 'business', business_id FROM tips
    UNION ALL SELECT 'photos', 'business', business_id FROM photos
    UNION ALL SELECT 'reviews', 'business', business_id FROM reviews
    UNION ALL SELECT 'tips', 'user', user_id FROM tips
    UNION ALL SELECT 'reviews', 'user', user_id FROM reviews
)
ANTI JOIN @profile_ids USING (side, entity_id)
GROUP BY ALL
