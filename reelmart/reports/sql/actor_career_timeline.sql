SELECT DISTINCT actor_id, release_year, count(*) OVER (PARTITION BY actor_id, release_year) AS year_films,
       count(*) OVER career AS films_to_date,
       (avg(user_rating) OVER career)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_rating_to_date,
       release_year - max(release_year) OVER (career RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS years_since_previous
FROM (SELECT *, year(release_date)::INT AS release_year FROM ${int_films_actors} WHERE release_date IS NOT NULL)
WINDOW career AS (PARTITION BY actor_id ORDER BY release_year)
