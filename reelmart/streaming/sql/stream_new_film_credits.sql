SELECT f.change_id, f.film_id, make_timestamp(epoch_us(f.changed_at)) AS inserted_at,
       count(DISTINCT c.actor_id) AS actors_credited, make_timestamp(epoch_us(min(c.changed_at))) AS first_credit_at
FROM film_changes f
LEFT JOIN (FROM credit_changes WHERE op = 'insert') c
    ON c.film_id = f.film_id AND c.changed_at >= f.changed_at
   AND epoch_us(c.changed_at) < epoch_us(f.changed_at) + 86400000000
WHERE f.op = 'insert' GROUP BY ALL
