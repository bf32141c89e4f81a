WITH credits AS (SELECT DISTINCT * FROM ${int_films_actors})
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       min(a.release_date) AS first_film_date, max(a.release_date) AS latest_film_date,
       avg(a.user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
FROM credits a JOIN credits b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY ALL HAVING count(*) > 1
