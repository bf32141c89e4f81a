SELECT film_id, primary_category, user_rating,
       dense_rank() OVER (PARTITION BY primary_category ORDER BY user_rating DESC NULLS FIRST) AS score_rank
FROM ${categorized_films}
