WITH stored AS (SELECT * EXCLUDE (line_no, compliment_list) FROM @current_users),
delivered AS (
    SELECT * EXCLUDE (line_no) FROM @load_users_json
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (user_id)
UNION ALL
SELECT delivered.*,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN stored IS NOT DISTINCT FROM delivered THEN 'unchanged'
            ELSE 'updated' END
FROM delivered LEFT JOIN stored ON stored.user_id = delivered.user_id
