WITH lines AS (
    SELECT line_no, string_split(raw_line, ',') AS fields, try_cast(fields[3] AS DOUBLE) AS number
    FROM csv_lines
    WHERE file_name = 'train.csv' AND contains(raw_line, ',') AND NOT starts_with(raw_line, 'user_id')
)
SELECT line_no, fields[1] AS user_id, fields[2] AS business_id,
       CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(number) THEN number END AS stars
FROM lines
