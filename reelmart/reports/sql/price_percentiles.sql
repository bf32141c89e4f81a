SELECT film_id, price,
       (100 * percent_rank() OVER (ORDER BY price NULLS LAST))::DECIMAL(24, 10)::DECIMAL(5, 2) AS price_percentile
FROM ${stg_films}
