SELECT rating AS bad_value, count(*) AS n_rows
FROM films WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') GROUP BY ALL
