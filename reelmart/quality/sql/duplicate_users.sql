SELECT *, min(id) OVER copies AS first_id, count(*) OVER copies AS group_size
FROM (SELECT id, upper(trim(email, ' ')) AS match_email FROM users)
WHERE regexp_full_match(match_email, '[^@ ]+@[^@ ]+')
WINDOW copies AS (PARTITION BY match_email)
QUALIFY group_size > 1
