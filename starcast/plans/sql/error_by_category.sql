SELECT category, count(*) AS n, count(DISTINCT business_id) AS n_businesses,
       sqrt(avg(sq_error)) AS rmse, avg(abs_error) AS mae, avg(error) AS mean_error
FROM @residuals JOIN @current_categories USING (business_id)
GROUP BY category
