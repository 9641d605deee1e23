-- The delivered lines that are one JSON object.
SELECT * FROM json_lines
WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
