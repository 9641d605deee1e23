WITH ranked AS (
    SELECT business_id,
           row_number() OVER (ORDER BY round(sum(sq_error), 8) DESC, business_id)::INTEGER AS place,
           count(*) AS n, sum(sq_error) AS sum_sq_error,
           sum(sq_error) / nullif(sum(sum(sq_error)) OVER (), 0) AS error_share,
           avg(error) AS mean_error
    FROM @residuals
    GROUP BY business_id
)
SELECT ranked.*, stars AS b_star
FROM ranked LEFT JOIN @current_businesses USING (business_id)
WHERE place <= 100
