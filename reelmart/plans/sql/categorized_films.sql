SELECT f.*, year(release_date)::INT AS release_year, rating_tier,
       coalesce((SELECT min(category_name) FROM ${stg_film_category} g WHERE g.film_id = f.film_id),
                'UNSPECIFIED') AS primary_category
FROM ${stg_films} f JOIN ${film_tiers} USING (film_id)
