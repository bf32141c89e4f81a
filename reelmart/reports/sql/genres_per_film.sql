SELECT film_id, count(DISTINCT category_name) AS genres
FROM films LEFT JOIN ${stg_film_category} USING (film_id) GROUP BY ALL
