SELECT film_id, string_agg(actor_name, ', ' ORDER BY actor_name) AS cast_roster
FROM film_actors JOIN actors USING (actor_id) GROUP BY ALL
