SELECT 'film_actors' AS child_table, 'film_id' AS child_column, film_id AS missing_id, actor_id AS row_ref
FROM film_actors ANTI JOIN films USING (film_id)
UNION ALL
SELECT 'film_actors', 'actor_id', actor_id, film_id FROM film_actors ANTI JOIN actors USING (actor_id)
UNION ALL
SELECT 'film_category', 'film_id', film_id, category_id FROM film_category ANTI JOIN films USING (film_id)
WHERE film_id IS NOT NULL
