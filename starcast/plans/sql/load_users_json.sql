-- The accepted lines of the user file.
SELECT line_no,
       any_value(text) FILTER (key = 'user_id') AS user_id,
       any_value(number) FILTER (key = 'average_stars') AS average_stars,
       any_value(whole) FILTER (key = 'review_count') AS review_count,
       any_value(text) FILTER (key = 'member_since') AS member_since,
       any_value(text) FILTER (key = 'friends') AS friends,
       any_value(text) FILTER (key = 'elite') AS elite,
       any_value(whole) FILTER (key = 'useful') AS useful,
       any_value(whole) FILTER (key = 'funny') AS funny,
       any_value(whole) FILTER (key = 'cool') AS cool,
       any_value(whole) FILTER (key = 'fans') AS fans,
       any_value(whole) FILTER (key = 'compliment_hot') AS compliment_hot,
       any_value(whole) FILTER (key = 'compliment_more') AS compliment_more,
       any_value(whole) FILTER (key = 'compliment_profile') AS compliment_profile,
       any_value(whole) FILTER (key = 'compliment_cute') AS compliment_cute,
       any_value(whole) FILTER (key = 'compliment_note') AS compliment_note,
       any_value(whole) FILTER (key = 'compliment_plain') AS compliment_plain,
       any_value(whole) FILTER (key = 'compliment_cool') AS compliment_cool,
       any_value(whole) FILTER (key = 'compliment_funny') AS compliment_funny,
       any_value(whole) FILTER (key = 'compliment_writer') AS compliment_writer,
       any_value(whole) FILTER (key = 'compliment_photos') AS compliment_photos
FROM @json_members
WHERE file_name = 'user.json'
GROUP BY line_no
HAVING user_id IS NOT NULL
