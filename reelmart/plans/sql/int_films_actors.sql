SELECT f.*, a.*
FROM ${stg_films} f, film_actors c, ${stg_actors} a
WHERE c.film_id = f.film_id AND c.actor_id = a.actor_id
