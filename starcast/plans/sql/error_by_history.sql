WITH rated AS (SELECT * FROM train_ratings WHERE isfinite(stars)),
histories AS (
    SELECT *, [CASE WHEN n IS NULL THEN '0' WHEN n < 5 THEN '1-4' WHEN n < 20 THEN '5-19'
                    WHEN n < 100 THEN '20-99' ELSE '100+' END
               FOR n IN [of_user, of_business]] AS bands
    FROM @residuals
    LEFT JOIN (SELECT user_id, count(*) AS of_user FROM rated GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT business_id, count(*) AS of_business FROM rated GROUP BY ALL) USING (business_id)
)
SELECT bands[1] AS user_band, bands[2] AS business_band, count(*) AS n,
       sqrt(avg(sq_error)) AS rmse, avg(abs_error) AS mae, avg(error) AS mean_error
FROM histories
GROUP BY ALL
