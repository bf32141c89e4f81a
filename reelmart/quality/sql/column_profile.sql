WITH columns (table_name, column_name, is_text, ordered) AS (
    SELECT 'films', 'film_id', false, list_sort(list(film_id))::VARCHAR[] FROM films
    UNION ALL SELECT 'films', 'title', true, list_sort(list(title))::VARCHAR[] FROM films
    UNION ALL SELECT 'films', 'release_date', false, list_sort(list(release_date))::VARCHAR[] FROM films
    UNION ALL SELECT 'films', 'price', false, list_sort(list(price))::VARCHAR[] FROM films
    UNION ALL SELECT 'films', 'rating', true, list_sort(list(rating))::VARCHAR[] FROM films
    UNION ALL SELECT 'films', 'user_rating', false, list_sort(list(user_rating))::VARCHAR[] FROM films
    UNION ALL SELECT 'actors', 'actor_id', false, list_sort(list(actor_id))::VARCHAR[] FROM actors
    UNION ALL SELECT 'actors', 'actor_name', true, list_sort(list(actor_name))::VARCHAR[] FROM actors
    UNION ALL SELECT 'film_actors', 'film_id', false, list_sort(list(film_id))::VARCHAR[] FROM film_actors
    UNION ALL SELECT 'film_actors', 'actor_id', false, list_sort(list(actor_id))::VARCHAR[] FROM film_actors
    UNION ALL SELECT 'film_category', 'category_id', false, list_sort(list(category_id))::VARCHAR[] FROM film_category
    UNION ALL SELECT 'film_category', 'film_id', false, list_sort(list(film_id))::VARCHAR[] FROM film_category
    UNION ALL SELECT 'film_category', 'category_name', true, list_sort(list(category_name))::VARCHAR[] FROM film_category
    UNION ALL SELECT 'users', 'id', false, list_sort(list(id))::VARCHAR[] FROM users
    UNION ALL SELECT 'users', 'first_name', true, list_sort(list(first_name))::VARCHAR[] FROM users
    UNION ALL SELECT 'users', 'last_name', true, list_sort(list(last_name))::VARCHAR[] FROM users
    UNION ALL SELECT 'users', 'email', true, list_sort(list(email))::VARCHAR[] FROM users
    UNION ALL SELECT 'users', 'date_of_birth', false, list_sort(list(date_of_birth))::VARCHAR[] FROM users),
filled AS (SELECT *, [cell FOR cell IN ordered IF cell IS NOT NULL] AS cells FROM columns)
SELECT table_name, column_name, coalesce(len(ordered), 0) AS row_count,
       coalesce(len(ordered) - len(cells), 0) AS null_count, coalesce(list_unique(cells), 0)::BIGINT AS distinct_count,
       coalesce(list_max(map_values(list_histogram(cells))), 0)::BIGINT AS top_value_rows,
       cells[1] AS min_value, cells[-1] AS max_value,
       if(is_text, list_max([length(cell) FOR cell IN cells]), NULL)::INT AS max_length
FROM filled
