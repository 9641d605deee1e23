SELECT line_no,
       replace(file_name, '.json', '') AS kind,
       any_value(text) FILTER (key = 'user_id' AND file_name <> 'photo.json') AS user_id,
       any_value(text) FILTER (key = 'business_id') AS business_id,
       any_value(whole) FILTER (key = 'useful' AND file_name = 'review.json') AS useful,
       any_value(whole) FILTER (key = 'funny' AND file_name = 'review.json') AS funny,
       any_value(whole) FILTER (key = 'cool' AND file_name = 'review.json') AS cool
FROM @json_members
WHERE file_name IN ('tip.json', 'photo.json', 'review.json')
GROUP BY line_no, file_name
HAVING business_id IS NOT NULL AND (user_id IS NOT NULL OR file_name = 'photo.json')
