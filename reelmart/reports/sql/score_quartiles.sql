SELECT film_id, user_rating, ntile(4) OVER (ORDER BY user_rating DESC NULLS FIRST, film_id)::INT AS quartile
FROM ${stg_films}
