WITH fields AS @field_values,
counted AS (
    SELECT * FROM fields
    WHERE kind = 'id' OR line_no NOT IN (SELECT line_no FROM fields WHERE kind = 'id' AND NOT usable)
)
SELECT file_name, key AS field, count(line_no) AS n_lines,
       count(*) FILTER (is_absent) AS n_absent,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (NOT (is_absent OR is_null OR usable)) AS n_unusable,
       count(*) FILTER (usable) AS n_usable,
       n_lines > 0 AND n_lines = n_absent AS is_missing
FROM @declared_fields LEFT JOIN counted USING (file_name, key)
GROUP BY file_name, key
