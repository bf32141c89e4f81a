SELECT film_id, category_name AS primary_category FROM ${stg_film_category} WHERE film_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category_name) = 1
