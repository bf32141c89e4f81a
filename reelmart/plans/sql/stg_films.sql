SELECT film_id, title, release_date, price::DECIMAL(10, 2) AS price, rating,
       user_rating::DECIMAL(3, 1) AS user_rating
FROM films
