WITH parents AS (
    SELECT *, if(reason IS NULL, row_number() OVER (PARTITION BY table_name, reason ORDER BY old_id), NULL) AS new_id
    FROM (
        SELECT 'films' AS table_name, film_id AS old_id,
               CASE WHEN title IS NULL THEN 'null_value'
                    WHEN length(title) > 255 OR length(rating) > 10 THEN 'too_long'
                    WHEN user_rating NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS reason
        FROM films
        UNION ALL
        SELECT 'actors', actor_id,
               CASE WHEN actor_name IS NULL THEN 'null_value' WHEN length(actor_name) > 255 THEN 'too_long' END
        FROM actors
        UNION ALL
        SELECT 'users', id,
               CASE WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 THEN 'too_long' END
        FROM users
    )
), new_films AS (
    SELECT old_id AS film_id, new_id AS film FROM parents WHERE table_name = 'films'
), new_actors AS (
    SELECT old_id AS actor_id, new_id AS actor FROM parents WHERE table_name = 'actors'
), links AS (
    SELECT 'film_category' AS table_name, category_id AS old_id, film,
           CASE WHEN category_name IS NULL THEN 'null_value'
                WHEN length(category_name) > 50 THEN 'too_long'
                WHEN film_id IS NOT NULL AND film IS NULL THEN 'no_parent' END AS reason,
           if(reason IS NULL, row_number() OVER (PARTITION BY reason ORDER BY category_id), NULL) AS new_id
    FROM film_category LEFT JOIN new_films USING (film_id)
), credits AS (
    SELECT DISTINCT 'film_actors' AS table_name, film_id AS old_id, actor_id AS old_actor_id, film, actor,
           CASE WHEN film_id IS NULL OR actor_id IS NULL THEN 'null_value'
                WHEN film IS NULL OR actor IS NULL THEN 'no_parent' END AS reason
    FROM film_actors LEFT JOIN new_films USING (film_id) LEFT JOIN new_actors USING (actor_id)
)
SELECT table_name, old_id, old_actor_id, reason, new_id,
       if(reason IS NULL, film, NULL) AS new_film_id, if(reason IS NULL, actor, NULL) AS new_actor_id
FROM (FROM parents UNION ALL BY NAME FROM links UNION ALL BY NAME FROM credits)
