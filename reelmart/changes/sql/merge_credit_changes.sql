SELECT film_id, actor_id, change_id AS last_change_id
FROM (SELECT DISTINCT ON (film_id, actor_id) * FROM credit_changes ORDER BY film_id, actor_id, change_id DESC)
WHERE op <> 'delete'
UNION ALL BY NAME
FROM film_actors ANTI JOIN credit_changes USING (film_id, actor_id)
