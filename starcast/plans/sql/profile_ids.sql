-- Every id that has a profile.
SELECT 'user' AS side, user_id AS entity_id FROM user_profiles
UNION
SELECT 'business', business_id FROM businesses
