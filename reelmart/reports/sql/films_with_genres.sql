SELECT film_id, title, category_id, category_name FROM films LEFT JOIN ${stg_film_category} USING (film_id)
