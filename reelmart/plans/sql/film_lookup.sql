SELECT film_id, title, release_date, rental_price AS price, mpaa_rating AS rating, user_rating,
       rating_tier AS rating_category, cast_roster AS actors
FROM ${dim_films}
WHERE title = 'Velmorra''s Lantern'
