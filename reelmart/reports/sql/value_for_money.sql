SELECT film_id, user_rating, price,
       (user_rating / nullif(price, 0))::DECIMAL(24, 10)::DECIMAL(10, 2) AS score_per_price
FROM ${stg_films}
