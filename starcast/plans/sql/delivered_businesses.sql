-- The accepted lines of the business file.
SELECT line_no,
       any_value(text) FILTER (key = 'business_id') AS business_id,
       any_value(number) FILTER (key = 'stars') AS stars,
       any_value(whole) FILTER (key = 'review_count') AS review_count,
       any_value(text) FILTER (key = 'categories') AS categories,
       any_value(text_map) FILTER (key = 'open_hours') AS open_hours
FROM @json_members
WHERE file_name = 'business.json'
GROUP BY line_no
HAVING business_id IS NOT NULL
