FROM ${stg_films} EXCEPT FROM ${stg_films} WHERE COLUMNS(*) IS NOT NULL
