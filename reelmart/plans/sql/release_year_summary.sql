SELECT year(release_date)::INT AS release_year, count(*) AS total_films,
       avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_price,
       avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
FROM films GROUP BY ALL
