WITH years AS (
    SELECT category_name, release_year, count(*) AS film_count,
           avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_price,
           avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
    FROM ${films_by_genre} WHERE release_year IS NOT NULL GROUP BY ALL)
SELECT y.*,
       (100 * y.film_count / sum(y.film_count) OVER (PARTITION BY y.release_year))::DECIMAL(24, 10)::DECIMAL(5, 2)
           AS year_share_percentage,
       dense_rank() OVER (PARTITION BY y.release_year ORDER BY y.film_count DESC) AS year_rank,
       y.film_count - coalesce(p.film_count, 0) AS count_change
FROM years y LEFT JOIN years p ON p.category_name = y.category_name AND p.release_year = y.release_year - 1
