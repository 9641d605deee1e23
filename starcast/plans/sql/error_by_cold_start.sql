WITH flagged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM user_profiles) AS cold_user,
           business_id NOT IN (SELECT business_id FROM businesses) AS cold_business
    FROM @residuals
),
cases (cold_user, cold_business) AS (VALUES (false, false), (false, true), (true, false), (true, true))
SELECT cold_user, cold_business, count(error) AS n, sqrt(avg(sq_error)) AS rmse,
       count(*) FILTER (abs_error < 1) AS err_0_1,
       count(*) FILTER (abs_error >= 1 AND abs_error < 2) AS err_1_2,
       count(*) FILTER (abs_error >= 2 AND abs_error < 3) AS err_2_3,
       count(*) FILTER (abs_error >= 3 AND abs_error < 4) AS err_3_4,
       count(*) FILTER (abs_error >= 4) AS err_4_up
FROM cases LEFT JOIN flagged USING (cold_user, cold_business)
GROUP BY ALL
