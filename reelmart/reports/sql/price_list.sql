SELECT film_id, title, rating AS mpaa_rating, price AS rental_price FROM ${stg_films}
