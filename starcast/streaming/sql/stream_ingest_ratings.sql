SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no,
       count(*) AS n_lines
FROM @load_ratings_csv
WHERE stars IS NOT NULL
GROUP BY user_id, business_id
