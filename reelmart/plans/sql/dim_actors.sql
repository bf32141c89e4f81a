WITH credits AS ${int_films_actors}
SELECT a.*, career.*,
       coalesce(date_diff('year', career_debut_date, career_latest_date), 0)::INT AS career_span_years,
       coalesce(s.category_name, 'GENERAL') AS primary_genre_specialty
FROM ${stg_actors} a LEFT JOIN ${actor_specialties} s USING (actor_id),
     LATERAL (SELECT count(DISTINCT film_id) AS total_films_credited, min(release_date) AS career_debut_date,
                     max(release_date) AS career_latest_date
              FROM credits c WHERE c.actor_id = a.actor_id) career
