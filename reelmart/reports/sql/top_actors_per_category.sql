SELECT *, rank() OVER (PARTITION BY category_name
                       ORDER BY total_films DESC, avg_user_rating DESC NULLS FIRST) AS actor_rank
FROM (SELECT category_name, actor_id, actor_name, count(*) AS total_films,
             avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
      FROM ${films_by_genre} JOIN film_actors USING (film_id) JOIN actors USING (actor_id) GROUP BY ALL)
QUALIFY actor_rank <= 10
