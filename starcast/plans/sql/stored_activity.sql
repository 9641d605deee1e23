-- All stored tips, photos and reviews as one table.
SELECT 'review' AS kind, user_id, business_id, useful, funny, cool FROM reviews
UNION ALL BY NAME SELECT 'tip' AS kind, user_id, business_id FROM tips
UNION ALL BY NAME SELECT 'photo' AS kind, business_id FROM photos
