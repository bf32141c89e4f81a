SELECT film_id, user_rating, price,
       row_number() OVER (ORDER BY user_rating DESC NULLS FIRST, price DESC NULLS FIRST, film_id) AS place
FROM ${stg_films}
