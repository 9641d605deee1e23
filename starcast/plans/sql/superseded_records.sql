WITH records AS (
    SELECT 'businesses' AS table_name, line_no, [business_id] AS key,
           to_json((business_name, stars, review_count, categories,
                    list_sort(map_entries(open_hours)))) AS content
    FROM businesses
    UNION ALL
    SELECT 'user_profiles', line_no, [user_id], to_json(row(*COLUMNS(* EXCLUDE (line_no))))
    FROM user_profiles
    UNION ALL
    SELECT 'checkins', line_no, [business_id], to_json(list_sort(map_entries(time_slots)))
    FROM checkins
    UNION ALL
    SELECT 'train_ratings', line_no, [user_id, business_id], to_json(stars)
    FROM train_ratings WHERE isfinite(stars)
)
SELECT table_name, line_no, first_value(line_no) OVER latest AS kept_line_no,
       content IS DISTINCT FROM first_value(content) OVER latest AS differs
FROM records
WINDOW latest AS (PARTITION BY table_name, key ORDER BY line_no DESC)
QUALIFY line_no <> kept_line_no
