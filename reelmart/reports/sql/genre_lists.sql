SELECT film_id, string_agg(DISTINCT category_name, ', ' ORDER BY category_name) AS categories
FROM films LEFT JOIN ${stg_film_category} USING (film_id) GROUP BY ALL
