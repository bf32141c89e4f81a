SELECT actor_id, first(category_name ORDER BY links DESC, category_name) AS category_name
FROM (SELECT actor_id, category_name, count(*) AS links
      FROM film_actors JOIN films USING (film_id) JOIN ${stg_film_category} USING (film_id) GROUP BY ALL)
GROUP BY ALL
