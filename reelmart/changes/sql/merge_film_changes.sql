SELECT film_id, title, release_date, price, rating, user_rating, change_id AS last_change_id
FROM (SELECT DISTINCT ON (film_id) * FROM film_changes ORDER BY film_id, change_id DESC) WHERE op <> 'delete'
UNION ALL BY NAME
FROM films ANTI JOIN film_changes USING (film_id)
