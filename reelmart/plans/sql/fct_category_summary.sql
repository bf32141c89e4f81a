WITH genres AS (
    SELECT category_name, count(DISTINCT film_id) AS total_films,
           avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_price,
           avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating,
           max(user_rating) AS best_rating, min(user_rating) AS worst_rating
    FROM ${stg_film_category} JOIN ${stg_films} USING (film_id) GROUP BY ALL)
SELECT *, dense_rank() OVER by_size AS category_popularity_rank,
       (100 * total_films / (SELECT sum(total_films) FROM genres))::DECIMAL(24, 10)::DECIMAL(5, 2)
           AS catalog_share_percentage,
       (SELECT avg(avg_user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) FROM genres) AS catalog_overall_avg_rating
FROM genres
WINDOW by_size AS (ORDER BY total_films DESC, avg_user_rating DESC NULLS FIRST)
