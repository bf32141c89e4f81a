SELECT category_name, release_year, film_id, title, user_rating,
       rank() OVER (PARTITION BY category_name, release_year ORDER BY user_rating DESC) AS film_rank
FROM ${films_by_genre} WHERE user_rating IS NOT NULL AND release_year IS NOT NULL
QUALIFY film_rank <= 10
