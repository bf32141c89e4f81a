SELECT film_id, year(release_date)::INT AS release_year, release_year // 10 * 10 AS decade FROM films
