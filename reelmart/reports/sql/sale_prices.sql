SELECT film_id, price, (price * 0.85)::DECIMAL(10, 2) AS sale_price, (price - sale_price)::DECIMAL(10, 2) AS saving
FROM ${stg_films}
