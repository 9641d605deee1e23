-- What every object line has for each declared field of its file.
SELECT line_no, objects.file_name, key, kind, type IS NULL AS is_absent,
       coalesce(type = 'NULL', false) AS is_null,
       CASE kind WHEN 'number' THEN number IS NOT NULL
                 WHEN 'whole' THEN whole IS NOT NULL
                 WHEN 'text_map' THEN text_map IS NOT NULL
                 WHEN 'count_map' THEN count_map IS NOT NULL
                 ELSE text IS NOT NULL END AS usable
FROM @json_objects AS objects
JOIN @declared_fields USING (file_name)
LEFT JOIN @json_members USING (line_no, key)
