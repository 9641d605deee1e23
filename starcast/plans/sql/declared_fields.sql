-- The keys that are read from each JSON file, and what kind of value each must have.
SELECT file_name, kind, unnest(keys) AS key FROM (VALUES
    ('business.json', 'id', ['business_id']),
    ('business.json', 'number', ['stars']),
    ('business.json', 'whole', ['review_count']),
    ('business.json', 'text', ['categories']),
    ('business.json', 'text_map', ['open_hours']),
    ('user.json', 'id', ['user_id']),
    ('user.json', 'number', ['average_stars']),
    ('user.json', 'text', ['member_since', 'friends', 'elite']),
    ('user.json', 'whole', ['review_count', 'useful', 'funny', 'cool', 'fans',
        'compliment_hot', 'compliment_more', 'compliment_profile', 'compliment_cute',
        'compliment_note', 'compliment_plain', 'compliment_cool', 'compliment_funny',
        'compliment_writer', 'compliment_photos']),
    ('checkin.json', 'id', ['business_id']),
    ('checkin.json', 'count_map', ['time_slots']),
    ('tip.json', 'id', ['user_id', 'business_id']),
    ('photo.json', 'id', ['business_id']),
    ('review.json', 'id', ['user_id', 'business_id']),
    ('review.json', 'whole', ['useful', 'funny', 'cool'])
) AS needed (file_name, kind, keys)
