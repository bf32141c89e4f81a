FROM ${stg_films} WHERE user_rating IS NOT NULL
