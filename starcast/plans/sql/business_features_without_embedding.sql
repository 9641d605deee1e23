-- The fourteen business features that do not come from the category embedding.
SELECT business_id, stars AS b_star, review_count AS b_rate_num,
       coalesce(len(string_split(categories, ',')), 0) AS b_categories,
       coalesce(cardinality(open_hours), 0)::BIGINT AS b_time,
       coalesce(total_visits, 0) AS b_checkin_sum, coalesce(mean_visits, 0) AS b_checkin_avg,
       coalesce(COLUMNS('^b_(tip|photo|useful|funny|cool).*'), 0) AS '\0'
FROM @current_businesses
LEFT JOIN @checkin_peak_slots USING (business_id)
LEFT JOIN @stream_business_activity USING (business_id)
