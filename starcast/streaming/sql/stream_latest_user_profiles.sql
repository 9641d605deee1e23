SELECT user_id, line_no, count(*) OVER (PARTITION BY user_id) AS n_versions,
       average_stars AS u_star, review_count AS u_rate_num,
       CASE WHEN regexp_full_match(member_since, '\d{4}-\d\d?-\d\d?') AND member_since >= '0001'
            THEN DATE '2022-04-01' - try_cast(member_since AS DATE) END AS u_since,
       useful AS u_useful, coalesce(len(string_split(friends, ',')), 0) AS u_friend,
       funny AS u_funny, cool AS u_cool, fans AS u_fans,
       coalesce(len(string_split(elite, ',')), 0) AS u_elite,
       compliment_hot AS c1, compliment_more AS c2, compliment_profile AS c3,
       compliment_cute AS c4, compliment_cute AS c5, compliment_note AS c6,
       compliment_plain AS c7, compliment_cool AS c8, compliment_funny AS c9,
       compliment_writer AS c10, compliment_photos AS c11
FROM user_profiles
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
