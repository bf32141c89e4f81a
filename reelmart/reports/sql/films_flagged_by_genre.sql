SELECT DISTINCT f.film_id, title, category_name
FROM films f LEFT JOIN ${stg_film_category} g ON g.film_id = f.film_id AND g.category_name = 'DRAMA'
