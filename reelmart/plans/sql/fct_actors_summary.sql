WITH figures AS ${actor_figures}
SELECT *, row_number() OVER by_output AS actor_productivity_rank,
       (100 * percent_rank() OVER by_rating)::DECIMAL(24, 10)::DECIMAL(5, 2) AS rating_percentile,
       (SELECT avg(avg_user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) FROM figures) AS market_avg_actor_rating
FROM figures
WINDOW by_output AS (ORDER BY total_films DESC, avg_user_rating DESC NULLS FIRST, actor_id),
       by_rating AS (ORDER BY avg_user_rating NULLS LAST)
