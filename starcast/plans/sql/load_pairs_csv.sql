SELECT line_no, row_number() OVER (ORDER BY line_no) AS row_no,
       split_part(raw_line, ',', 1) AS user_id, split_part(raw_line, ',', 2) AS business_id
FROM csv_lines
WHERE file_name = 'pairs.csv' AND contains(raw_line, ',') AND NOT starts_with(raw_line, 'user_id')
