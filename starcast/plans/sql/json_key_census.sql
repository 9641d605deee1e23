SELECT file_name, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_lines, count(*) / any_value(file_lines) AS share
FROM @json_members
JOIN (SELECT file_name, count(*) AS file_lines FROM @json_objects GROUP BY ALL) USING (file_name)
GROUP BY ALL
