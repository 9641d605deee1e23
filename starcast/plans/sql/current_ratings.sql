-- Each pair's last rating with finite stars.
SELECT user_id, business_id, arg_max(stars, line_no) AS stars
FROM train_ratings
WHERE isfinite(stars)
GROUP BY ALL
