SELECT category_id, category_name, film_id, title FROM ${stg_film_category} JOIN films USING (film_id)
