WITH credits AS (SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM credit_changes)
SELECT DISTINCT ON (c.change_id) c.change_id, c.film_id, actor_id, op, c.changed_at,
       s.change_id AS film_change_id, coalesce(present, false) AS film_present,
       if(present, s.title, NULL) AS title, if(present, s.price, NULL) AS price,
       if(present, s.user_rating, NULL) AS user_rating
FROM credits c
LEFT JOIN ${film_states} s ON s.film_id = c.film_id AND coalesce(s.changed_at, '-infinity') <= c.changed_at
ORDER BY c.change_id, s.change_id DESC NULLS LAST
