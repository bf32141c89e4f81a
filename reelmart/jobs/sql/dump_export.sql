WITH source_rows (table_name, fields) AS (
    SELECT 'films', [film_id::TEXT, title, release_date::TEXT, price::TEXT, rating, user_rating::TEXT] FROM films
    UNION ALL SELECT 'actors', [actor_id::TEXT, actor_name] FROM actors
    UNION ALL SELECT 'film_actors', [film_id::TEXT, actor_id::TEXT] FROM film_actors
    UNION ALL SELECT 'film_category', [category_id::TEXT, film_id::TEXT, category_name] FROM film_category
    UNION ALL SELECT 'users', [id::TEXT, first_name, last_name, email, date_of_birth::TEXT] FROM users
)
SELECT table_name, array_to_string([
    coalesce(replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
    FOR field IN fields
], chr(9)) AS line_text
FROM source_rows
