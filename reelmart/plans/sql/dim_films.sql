SELECT film_id, title, release_date, release_year, rating AS mpaa_rating, price AS rental_price,
       user_rating, rating_tier, primary_category, genres.*, players.*
FROM ${categorized_films} f,
     LATERAL (SELECT coalesce(string_agg(category_name, ', ' ORDER BY category_name), 'N/A') AS all_categories,
                     count(*) AS total_genres
              FROM ${stg_film_category} g WHERE g.film_id = f.film_id) genres,
     LATERAL (SELECT count(DISTINCT actor_id) AS total_cast_members,
                     coalesce(string_agg(actor_name, ', ' ORDER BY actor_name), 'N/A') AS cast_roster
              FROM ${int_films_actors} c WHERE c.film_id = f.film_id) players
