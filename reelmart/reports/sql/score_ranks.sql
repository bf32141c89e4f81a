SELECT film_id, user_rating, dense_rank() OVER (ORDER BY user_rating DESC NULLS FIRST) AS score_rank
FROM ${stg_films}
