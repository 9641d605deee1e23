WITH links AS (
    SELECT DISTINCT user_id, trim(piece, ' ') AS friend
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM @current_users)
    WHERE trim(piece, ' ') NOT IN ('', 'None', user_id)
),
figures AS (
    SELECT line_no, count(friend) AS n_friends, count(rated.stars) AS n_rated,
           avg(rated.stars) AS friend_mean
    FROM holdout_pairs AS asked
    LEFT JOIN links ON links.user_id = asked.user_id
    LEFT JOIN @current_ratings AS rated
        ON rated.user_id = friend AND rated.business_id = asked.business_id
    WHERE asked.user_id IN (SELECT user_id FROM user_profiles)
    GROUP BY line_no
)
SELECT * EXCLUDE (stars) FROM holdout_pairs LEFT JOIN figures USING (line_no)
