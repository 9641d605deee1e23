-- The last value of every top-level key of every object line, as each type that it can be read as.
WITH members AS (
    SELECT line_no, file_name, member.key, member.type, member.value
    FROM @json_objects, json_each(raw_line) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY line_no, member.key)
)
SELECT line_no, file_name, key, type,
       CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number,
       CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT) END AS whole,
       CASE WHEN type = 'OBJECT' THEN value::MAP(VARCHAR, VARCHAR) END AS text_map,
       CASE WHEN type = 'OBJECT'
                 AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(value, '$.*'))
            THEN try_cast(value AS MAP(VARCHAR, BIGINT)) END AS count_map
FROM members
