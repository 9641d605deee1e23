WITH stated AS (
    SELECT 'user' AS side, user_id AS entity_id, average_stars AS stars, review_count
    FROM @current_users
    UNION ALL
    SELECT 'business', business_id, stars, review_count FROM @current_businesses
),
seen AS (
    SELECT 'user' AS side, user_id AS entity_id, avg(stars) AS seen_stars, count(*) AS n
    FROM train_ratings WHERE isfinite(stars) GROUP BY ALL
    UNION ALL
    SELECT 'business', business_id, avg(stars), count(*)
    FROM train_ratings WHERE isfinite(stars) GROUP BY ALL
)
SELECT side, entity_id, CASE WHEN isfinite(stars) THEN stars END AS stated_stars,
       review_count AS stated_count, seen_stars, coalesce(n, 0) AS seen_count,
       stated_stars - seen_stars AS gap, seen_count > stated_count AS undercounted
FROM stated LEFT JOIN seen USING (side, entity_id)
