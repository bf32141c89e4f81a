SELECT film_id, title, year(release_date)::INT AS release_year, user_rating,
       (avg(user_rating) OVER cohort)::DECIMAL(24, 10)::DECIMAL(4, 2) AS year_avg_rating
FROM ${stg_films}
WINDOW cohort AS (PARTITION BY year(release_date))
QUALIFY user_rating * count(user_rating) OVER cohort > sum(user_rating) OVER cohort
