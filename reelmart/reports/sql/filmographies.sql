SELECT a.actor_id, actor_name, f.film_id, title, category_name
FROM actors a
LEFT JOIN film_actors c ON c.actor_id = a.actor_id
LEFT JOIN films f ON f.film_id = c.film_id
LEFT JOIN ${stg_film_category} g ON g.film_id = f.film_id
