SELECT film_id, year(release_date)::INT AS release_year, user_rating,
       row_number() OVER (PARTITION BY year(release_date) ORDER BY user_rating DESC NULLS FIRST, film_id) AS place
FROM ${stg_films}
