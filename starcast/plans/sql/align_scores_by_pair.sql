WITH made AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no) AS occurrence,
           CASE WHEN NOT isnan(score) THEN greatest(1, least(5, score)) END AS prediction
    FROM outside_scores
),
asked AS (
    SELECT * REPLACE (CASE WHEN isfinite(stars) THEN stars END AS stars),
           row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no) AS occurrence
    FROM holdout_pairs
)
SELECT user_id, business_id, occurrence,
       CASE WHEN asked.line_no IS NULL THEN 'score_only'
            WHEN made.line_no IS NULL THEN 'label_only'
            ELSE 'matched' END AS status,
       prediction, stars, prediction - stars AS error, abs(error) AS abs_error,
       error * error AS sq_error
FROM made FULL JOIN asked USING (user_id, business_id, occurrence)
