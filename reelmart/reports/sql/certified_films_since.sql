FROM ${stg_films} WHERE rating = 'PG' AND year(release_date) >= 1990
