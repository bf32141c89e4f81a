WITH links AS (SELECT film_id, category_name, count(*) OVER (PARTITION BY category_name) AS n FROM ${films_by_genre})
SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS shared_films,
       a.n AS films_a, b.n AS films_b, count(*) * (SELECT count(DISTINCT film_id) FROM links) / (a.n * b.n) AS lift
FROM links a JOIN links b ON a.film_id = b.film_id AND a.category_name < b.category_name
GROUP BY a.category_name, b.category_name, a.n, b.n
