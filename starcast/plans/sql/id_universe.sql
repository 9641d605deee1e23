-- Every rated or requested id, with its rows in each table.
SELECT side, entity_id,
       count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS holdout_rows
FROM (
    SELECT 'user' AS side, user_id AS entity_id, true AS trains FROM train_ratings
    UNION ALL SELECT 'business', business_id, true FROM train_ratings
    UNION ALL SELECT 'user', user_id, false FROM holdout_pairs
    UNION ALL SELECT 'business', business_id, false FROM holdout_pairs
)
GROUP BY ALL
