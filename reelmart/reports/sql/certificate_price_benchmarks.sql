SELECT film_id, rating, price,
       (avg(price) OVER (PARTITION BY rating))::DECIMAL(24, 10)::DECIMAL(10, 2) AS certificate_avg_price
FROM ${stg_films}
