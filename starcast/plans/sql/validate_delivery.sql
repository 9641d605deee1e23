WITH needed AS @declared_fields,
fields AS @field_values,
judged AS (
    SELECT file_name, line_no,
           CASE WHEN file_name NOT IN (SELECT file_name FROM needed) THEN 'unknown_file'
                WHEN line_no NOT IN (SELECT line_no FROM fields) THEN 'malformed'
                WHEN line_no IN (SELECT line_no FROM fields WHERE kind = 'id' AND NOT usable)
                    THEN 'no_id'
                WHEN line_no IN (SELECT line_no FROM fields WHERE NOT usable AND NOT is_null)
                    THEN 'incomplete'
                ELSE 'ok' END AS verdict
    FROM json_lines
    UNION ALL
    SELECT file_name, line_no,
           CASE WHEN file_name NOT IN ('train.csv', 'pairs.csv') THEN 'unknown_file'
                WHEN starts_with(raw_line, 'user_id') THEN 'header'
                WHEN NOT contains(raw_line, ',') THEN 'malformed'
                WHEN line_no IN (SELECT line_no FROM @load_ratings_csv WHERE stars IS NULL)
                    THEN 'incomplete'
                ELSE 'ok' END
    FROM csv_lines
)
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM judged
GROUP BY file_name, verdict
