FROM ${stg_films} WHERE title = 'Velmorra''s Lantern'
