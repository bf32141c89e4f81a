SELECT film_id, title, user_rating FROM ${stg_films} ORDER BY user_rating DESC NULLS FIRST, film_id
