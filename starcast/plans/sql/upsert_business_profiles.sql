WITH stored AS (
    SELECT business_id, stars, review_count, categories, list_sort(map_entries(open_hours)) AS hours
    FROM @current_businesses
),
delivered AS (
    SELECT business_id, stars, review_count, categories, list_sort(map_entries(open_hours)) AS hours
    FROM @delivered_businesses
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
),
merged AS (
    SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (business_id)
    UNION ALL
    SELECT delivered.*,
           CASE WHEN stored.business_id IS NULL THEN 'inserted'
                WHEN stored IS NOT DISTINCT FROM delivered THEN 'unchanged'
                ELSE 'updated' END
    FROM delivered LEFT JOIN stored ON stored.business_id = delivered.business_id
)
SELECT business_id, stars, review_count, categories, len(hours) AS hours_entries, outcome FROM merged
