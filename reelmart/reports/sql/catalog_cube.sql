SELECT grouping(primary_category, rating, decade)::INT AS grouping_level, primary_category,
       rating AS mpaa_rating, decade, count(*) AS film_count, count(*) FILTER (user_rating >= 4.5) AS excellent_films,
       avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_price,
       avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
FROM (SELECT *, release_year // 10 * 10 AS decade FROM ${categorized_films})
GROUP BY CUBE (primary_category, rating, decade) HAVING count(*) > 0
