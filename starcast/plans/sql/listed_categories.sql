-- One row per business record and category on it.
SELECT DISTINCT line_no, business_id, unnest(string_split(coalesce(categories, ''), ', ')) AS category
FROM businesses
