-- Each user's last profile record.
SELECT * FROM user_profiles
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
