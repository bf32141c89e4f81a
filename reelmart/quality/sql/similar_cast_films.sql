WITH casts AS (
    SELECT film_id, actor_id, count(*) OVER (PARTITION BY film_id) AS size
    FROM ${int_films_actors} GROUP BY film_id, actor_id)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b ON a.actor_id = b.actor_id AND a.film_id < b.film_id
WHERE 4 * least(a.size, b.size) >= 3 * greatest(a.size, b.size, 4)
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING shared_actors >= 3 AND similarity >= 0.75
