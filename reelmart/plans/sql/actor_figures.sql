SELECT a.*, career.*
FROM ${stg_actors} a,
     LATERAL (SELECT count(DISTINCT film_id) AS total_films,
                     avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_film_price,
                     avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating,
                     max(user_rating) AS best_film_rating,
                     min(release_date) AS first_film_date, max(release_date) AS latest_film_date
              FROM ${int_films_actors} c WHERE c.actor_id = a.actor_id) career
