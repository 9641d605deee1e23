-- The categories on each business's last profile record.
SELECT business_id, category
FROM @listed_categories
WHERE line_no IN (SELECT line_no FROM @current_businesses)
