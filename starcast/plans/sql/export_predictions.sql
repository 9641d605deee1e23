SELECT row_number() OVER (ORDER BY line_no) AS row_no, user_id, business_id,
       CASE WHEN NOT isnan(score) THEN greatest(1, least(5, score)) ELSE score END AS prediction
FROM outside_scores
WHERE NOT regexp_matches(user_id || business_id, '[,\r\n]')
