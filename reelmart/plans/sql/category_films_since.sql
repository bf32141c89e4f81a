SELECT film_id, title, primary_category, release_year, user_rating, category_rating_rank,
       rating_vs_category_benchmark
FROM ${fct_film_ratings}
WHERE primary_category = 'DRAMA' AND release_year >= 1990
ORDER BY user_rating DESC NULLS FIRST, film_id
