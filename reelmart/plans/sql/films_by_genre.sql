SELECT DISTINCT g.category_name, f.*, year(f.release_date)::INT AS release_year
FROM ${stg_films} f JOIN ${stg_film_category} g USING (film_id)
