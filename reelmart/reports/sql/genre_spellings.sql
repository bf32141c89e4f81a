SELECT category_id, entered.category_name AS spelling, staged.category_name
FROM film_category entered JOIN ${stg_film_category} staged USING (category_id)
