SELECT 'films' AS table_name, 'title' AS column_name, film_id AS row_id FROM films WHERE title IS NULL
UNION ALL SELECT 'films', 'release_date', film_id FROM films WHERE release_date IS NULL
UNION ALL SELECT 'films', 'price', film_id FROM films WHERE price IS NULL
UNION ALL SELECT 'films', 'rating', film_id FROM films WHERE rating IS NULL
UNION ALL SELECT 'films', 'user_rating', film_id FROM films WHERE user_rating IS NULL
UNION ALL SELECT 'actors', 'actor_name', actor_id FROM actors WHERE actor_name IS NULL
UNION ALL SELECT 'film_category', 'film_id', category_id FROM film_category WHERE film_id IS NULL
UNION ALL SELECT 'film_category', 'category_name', category_id FROM film_category WHERE category_name IS NULL
