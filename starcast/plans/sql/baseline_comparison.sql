WITH known AS (
    SELECT asked.stars,
           (SELECT avg(stars) FROM train_ratings WHERE isfinite(stars)) AS m,
           CASE WHEN isfinite(average_stars) THEN average_stars END AS u,
           CASE WHEN isfinite(business.stars) THEN business.stars END AS b
    FROM holdout_pairs AS asked
    LEFT JOIN @current_users USING (user_id)
    LEFT JOIN @current_businesses AS business USING (business_id)
    WHERE isfinite(asked.stars)
),
guesses AS (
    SELECT *, 'global_mean' AS predictor, m AS guess, false AS fell_back FROM known
    UNION ALL SELECT *, 'user_average', coalesce(u, m), u IS NULL FROM known
    UNION ALL SELECT *, 'business_stars', coalesce(b, m), b IS NULL FROM known
    UNION ALL SELECT *, 'additive', coalesce(u, m) + coalesce(b, m) - m, u + b IS NULL FROM known
),
errors AS (
    SELECT *, CASE WHEN m IS NOT NULL THEN greatest(1, least(5, guess)) - stars END AS error
    FROM guesses
)
SELECT predictor, count(stars) AS n, count(*) FILTER (fell_back) AS n_fallback,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT unnest(['global_mean', 'user_average', 'business_stars', 'additive']) AS predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
