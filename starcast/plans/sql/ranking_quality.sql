WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, business_id, occurrence)
               AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal_place
    FROM @residuals
)
SELECT user_id, count(*) AS n, arg_min(business_id, place) AS top_business_id,
       sum(stars / log2(place + 1)) FILTER (place <= 5) AS dcg,
       sum(stars / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal_dcg,
       CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg END AS ndcg
FROM ranked
GROUP BY user_id
HAVING count(*) >= 2
