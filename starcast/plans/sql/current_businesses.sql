-- Each business's last profile record.
SELECT * FROM businesses
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
