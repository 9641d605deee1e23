WITH errors AS (
    SELECT abs(greatest(1, least(5, score)) - stars) AS miss
    FROM (SELECT DISTINCT ON (user_id, business_id) * FROM outside_scores ORDER BY line_no DESC)
    JOIN (SELECT DISTINCT ON (user_id, business_id) * FROM holdout_pairs ORDER BY line_no DESC)
        USING (user_id, business_id)
    WHERE NOT isnan(score) AND isfinite(stars)
)
SELECT bucket::INTEGER AS bucket,
       (SELECT count(*) FROM errors WHERE least(floor(miss), 4) = bucket) AS n,
       (SELECT sqrt(avg(miss * miss)) FROM errors) AS overall_rmse
FROM range(5) AS buckets (bucket)
