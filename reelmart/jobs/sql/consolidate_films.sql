WITH entries AS (
    SELECT f.*, coalesce(first_film_id, film_id) AS survivor FROM films f LEFT JOIN ${duplicate_films} d USING (film_id)
), survivors AS (
    SELECT survivor, first(title ORDER BY film_id) AS title, first(release_date ORDER BY film_id) AS release_date,
           any_value(price ORDER BY film_id) AS price, any_value(rating ORDER BY film_id) AS rating,
           any_value(user_rating ORDER BY film_id) AS user_rating, count(*) AS group_size
    FROM entries GROUP BY survivor
)
SELECT survivor AS film_id, * EXCLUDE (survivor),
       (SELECT count(DISTINCT actor_id) FROM film_actors JOIN entries e USING (film_id) WHERE e.survivor = s.survivor)
           AS credit_count,
       (SELECT count(DISTINCT category_name) FROM ${stg_film_category} JOIN entries e USING (film_id)
        WHERE e.survivor = s.survivor) AS link_count
FROM survivors s
