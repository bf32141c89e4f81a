SELECT film_id, title, release_date, year(release_date)::INT AS release_year, price, rating, f.user_rating,
       players.*, categories, score_rank AS catalog_rating_rank,
       row_number() OVER cohort AS cohort_year_rank
FROM ${stg_films} f JOIN ${genre_lists} USING (film_id) JOIN ${score_ranks} USING (film_id),
     LATERAL (SELECT string_agg(DISTINCT actor_name, ', ' ORDER BY actor_name) AS cast_list,
                     count(DISTINCT actor_id) AS total_actors
              FROM ${int_films_actors} c WHERE c.film_id = f.film_id) players
WINDOW cohort AS (PARTITION BY year(release_date)
                  ORDER BY f.user_rating DESC NULLS FIRST, price DESC NULLS FIRST, film_id)
