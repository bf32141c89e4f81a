-- DuckDB maps one letter to one letter, so the sharp s is spelled out first.
SELECT category_id, film_id, upper(replace(category_name, 'ß', 'ss')) AS category_name
FROM film_category
