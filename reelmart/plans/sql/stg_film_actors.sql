SELECT film_id, actor_id FROM film_actors
