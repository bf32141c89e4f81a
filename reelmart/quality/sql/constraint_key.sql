SELECT film_id, actor_id, if(film_id IS NULL OR actor_id IS NULL, 'null_key', 'repeated') AS violation,
       count(*) FILTER (offered) AS offered_rows, count(*) FILTER (NOT offered) AS stored_rows
FROM (SELECT film_id, actor_id, true AS offered FROM credit_intake
      UNION ALL SELECT film_id, actor_id, false FROM film_actors)
GROUP BY film_id, actor_id
HAVING count(*) > 1 OR film_id IS NULL OR actor_id IS NULL
