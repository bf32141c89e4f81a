SELECT 'dim_films' AS mart_name, coalesce(list(film_id::VARCHAR), []) AS keys FROM ${dim_films}
UNION ALL SELECT 'dim_actors', coalesce(list(actor_id::VARCHAR), []) FROM ${dim_actors}
UNION ALL SELECT 'dim_categories', coalesce(list(category_name::VARCHAR), []) FROM ${dim_categories}
UNION ALL SELECT 'fct_film_ratings', coalesce(list(film_id::VARCHAR), []) FROM ${fct_film_ratings}
UNION ALL SELECT 'fct_films', coalesce(list(film_id::VARCHAR), []) FROM ${fct_films}
UNION ALL SELECT 'fct_actors_summary', coalesce(list(actor_id::VARCHAR), []) FROM ${fct_actors_summary}
UNION ALL SELECT 'fct_category_summary', coalesce(list(category_name::VARCHAR), []) FROM ${fct_category_summary}
