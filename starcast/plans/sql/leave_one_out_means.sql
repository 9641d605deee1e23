WITH rated AS (SELECT * REPLACE (CASE WHEN isfinite(stars) THEN stars END AS stars) FROM train_ratings)
SELECT line_no, user_id, business_id,
       count(stars) OVER other_businesses AS user_n, avg(stars) OVER other_businesses AS user_mean,
       count(stars) OVER other_users AS business_n, avg(stars) OVER other_users AS business_mean
FROM rated
WINDOW other_businesses AS (
           PARTITION BY user_id ORDER BY business_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
       other_users AS (
           PARTITION BY business_id ORDER BY user_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
