SELECT film_id, rating, price,
       (price - avg(price) OVER (PARTITION BY rating))::DECIMAL(24, 10)::DECIMAL(10, 2) AS price_vs_certificate
FROM ${stg_films}
