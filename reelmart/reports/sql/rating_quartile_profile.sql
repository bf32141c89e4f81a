SELECT rating_quartile, rating_tier, count(*) AS film_count, count(*) - count(user_rating) AS unrated_films,
       max(user_rating) AS best_rating, min(user_rating) AS worst_rating,
       avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
FROM ${fct_film_ratings} GROUP BY ALL
