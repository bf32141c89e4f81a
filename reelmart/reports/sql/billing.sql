SELECT film_id, title, actor_id, actor_name FROM ${int_films_actors}
