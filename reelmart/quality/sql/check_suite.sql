WITH stg_films AS ${stg_films},
stg_actors AS ${stg_actors},
stg_film_actors AS ${stg_film_actors},
stg_film_category AS ${stg_film_category},
dim_films AS ${dim_films},
dim_actors AS ${dim_actors},
dim_categories AS ${dim_categories},
fct_film_ratings AS ${fct_film_ratings},
fct_actors_summary AS ${fct_actors_summary},
fct_category_summary AS ${fct_category_summary},
results (table_name, column_name, check_name, failures) AS (
    SELECT 'films', 'film_id', 'unique', count(*)
        FROM (SELECT 1 FROM films GROUP BY film_id HAVING count(film_id) > 1)
    UNION ALL SELECT 'stg_films', 'film_id', 'unique', count(*)
        FROM (SELECT 1 FROM stg_films GROUP BY film_id HAVING count(film_id) > 1)
    UNION ALL SELECT 'dim_films', 'film_id', 'unique', count(*)
        FROM (SELECT 1 FROM dim_films GROUP BY film_id HAVING count(film_id) > 1)
    UNION ALL SELECT 'fct_film_ratings', 'film_id', 'unique', count(*)
        FROM (SELECT 1 FROM fct_film_ratings GROUP BY film_id HAVING count(film_id) > 1)
    UNION ALL SELECT 'actors', 'actor_id', 'unique', count(*)
        FROM (SELECT 1 FROM actors GROUP BY actor_id HAVING count(actor_id) > 1)
    UNION ALL SELECT 'stg_actors', 'actor_id', 'unique', count(*)
        FROM (SELECT 1 FROM stg_actors GROUP BY actor_id HAVING count(actor_id) > 1)
    UNION ALL SELECT 'dim_actors', 'actor_id', 'unique', count(*)
        FROM (SELECT 1 FROM dim_actors GROUP BY actor_id HAVING count(actor_id) > 1)
    UNION ALL SELECT 'fct_actors_summary', 'actor_id', 'unique', count(*)
        FROM (SELECT 1 FROM fct_actors_summary GROUP BY actor_id HAVING count(actor_id) > 1)
    UNION ALL SELECT 'dim_categories', 'category_name', 'unique', count(*)
        FROM (SELECT 1 FROM dim_categories GROUP BY category_name HAVING count(category_name) > 1)
    UNION ALL SELECT 'fct_category_summary', 'category_name', 'unique', count(*)
        FROM (SELECT 1 FROM fct_category_summary GROUP BY category_name HAVING count(category_name) > 1)
    UNION ALL SELECT 'film_category', 'category_id', 'unique', count(*)
        FROM (SELECT 1 FROM film_category GROUP BY category_id HAVING count(category_id) > 1)
    UNION ALL SELECT 'users', 'id', 'unique', count(*)
        FROM (SELECT 1 FROM users GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'films', 'film_id', 'not_null', count(*) - count(film_id) FROM films
    UNION ALL SELECT 'films', 'title', 'not_null', count(*) - count(title) FROM films
    UNION ALL SELECT 'films', 'price', 'not_null', count(*) - count(price) FROM films
    UNION ALL SELECT 'actors', 'actor_id', 'not_null', count(*) - count(actor_id) FROM actors
    UNION ALL SELECT 'actors', 'actor_name', 'not_null', count(*) - count(actor_name) FROM actors
    UNION ALL SELECT 'stg_actors', 'actor_id', 'not_null', count(*) - count(actor_id) FROM stg_actors
    UNION ALL SELECT 'stg_actors', 'actor_name', 'not_null', count(*) - count(actor_name) FROM stg_actors
    UNION ALL SELECT 'dim_actors', 'actor_id', 'not_null', count(*) - count(actor_id) FROM dim_actors
    UNION ALL SELECT 'dim_actors', 'actor_name', 'not_null', count(*) - count(actor_name) FROM dim_actors
    UNION ALL SELECT 'film_actors', 'film_id', 'not_null', count(*) - count(film_id) FROM film_actors
    UNION ALL SELECT 'film_actors', 'actor_id', 'not_null', count(*) - count(actor_id) FROM film_actors
    UNION ALL SELECT 'stg_film_actors', 'film_id', 'not_null', count(*) - count(film_id) FROM stg_film_actors
    UNION ALL SELECT 'stg_film_actors', 'actor_id', 'not_null', count(*) - count(actor_id) FROM stg_film_actors
    UNION ALL SELECT 'stg_film_category', 'category_id', 'not_null', count(*) - count(category_id)
        FROM stg_film_category
    UNION ALL SELECT 'stg_film_category', 'film_id', 'not_null', count(*) - count(film_id) FROM stg_film_category
    UNION ALL SELECT 'stg_film_category', 'category_name', 'not_null', count(*) - count(category_name)
        FROM stg_film_category
    UNION ALL SELECT 'stg_films', 'film_id', 'not_null', count(*) - count(film_id) FROM stg_films
    UNION ALL SELECT 'stg_films', 'title', 'not_null', count(*) - count(title) FROM stg_films
    UNION ALL SELECT 'stg_films', 'release_date', 'not_null', count(*) - count(release_date) FROM stg_films
    UNION ALL SELECT 'stg_films', 'price', 'not_null', count(*) - count(price) FROM stg_films
    UNION ALL SELECT 'stg_films', 'rating', 'not_null', count(*) - count(rating) FROM stg_films
    UNION ALL SELECT 'stg_films', 'user_rating', 'not_null', count(*) - count(user_rating) FROM stg_films
    UNION ALL SELECT 'dim_films', 'film_id', 'not_null', count(*) - count(film_id) FROM dim_films
    UNION ALL SELECT 'dim_films', 'title', 'not_null', count(*) - count(title) FROM dim_films
    UNION ALL SELECT 'dim_films', 'release_year', 'not_null', count(*) - count(release_year) FROM dim_films
    UNION ALL SELECT 'dim_films', 'primary_category', 'not_null', count(*) - count(primary_category) FROM dim_films
    UNION ALL SELECT 'fct_film_ratings', 'film_id', 'not_null', count(*) - count(film_id) FROM fct_film_ratings
    UNION ALL SELECT 'fct_film_ratings', 'overall_rating_rank', 'not_null', count(*) - count(overall_rating_rank)
        FROM fct_film_ratings
    UNION ALL SELECT 'fct_film_ratings', 'rating_quartile', 'not_null', count(*) - count(rating_quartile)
        FROM fct_film_ratings
    UNION ALL SELECT 'fct_actors_summary', 'actor_id', 'not_null', count(*) - count(actor_id) FROM fct_actors_summary
    UNION ALL SELECT 'dim_categories', 'category_name', 'not_null', count(*) - count(category_name)
        FROM dim_categories
    UNION ALL SELECT 'fct_category_summary', 'category_name', 'not_null', count(*) - count(category_name)
        FROM fct_category_summary
    UNION ALL SELECT 'film_category', 'category_id', 'not_null', count(*) - count(category_id) FROM film_category
    UNION ALL SELECT 'users', 'id', 'not_null', count(*) - count(id) FROM users
    UNION ALL SELECT 'stg_films', 'rating', 'accepted_values', count(*) FROM ${check_accepted_values}
    UNION ALL SELECT 'fct_film_ratings', 'rating_quartile', 'accepted_values', count(DISTINCT rating_quartile)
        FROM fct_film_ratings WHERE rating_quartile NOT IN (1, 2, 3, 4)
    UNION ALL SELECT 'fct_film_ratings', 'film_id', 'relationships', count(*)
        FROM fct_film_ratings ANTI JOIN dim_films USING (film_id)
    UNION ALL SELECT 'fct_actors_summary', 'actor_id', 'relationships', count(*)
        FROM fct_actors_summary ANTI JOIN dim_actors USING (actor_id))
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
