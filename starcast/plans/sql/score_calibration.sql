SELECT half_stars::INTEGER AS half_stars, count(error) AS n, avg(prediction) AS mean_prediction,
       avg(stars) AS mean_stars, sqrt(avg(sq_error)) AS rmse
FROM range(2, 11) AS bands (half_stars)
LEFT JOIN @residuals ON floor(2 * prediction) = half_stars
GROUP BY half_stars
