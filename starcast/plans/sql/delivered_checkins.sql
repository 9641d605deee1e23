-- The accepted lines of the check-in file.
SELECT line_no,
       any_value(text) FILTER (key = 'business_id') AS business_id,
       any_value(count_map) FILTER (key = 'time_slots') AS time_slots
FROM @json_members
WHERE file_name = 'checkin.json'
GROUP BY line_no
HAVING business_id IS NOT NULL
