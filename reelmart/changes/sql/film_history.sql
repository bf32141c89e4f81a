WITH turns AS (
    SELECT *, (present, title, release_date, price, rating, user_rating) AS state FROM ${film_states}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST))
SELECT film_id, count(*) FILTER (present) OVER film AS version_no, title, release_date, price, rating, user_rating,
       changed_at AS valid_from, lead(changed_at) OVER film AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW film AS (PARTITION BY film_id ORDER BY change_id NULLS FIRST)
QUALIFY present
