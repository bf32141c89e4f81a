SELECT *, count(*) AS n_rows
FROM (SELECT 'films' AS table_name, 'title' AS column_name, title AS repeated_value FROM films
      UNION ALL SELECT 'actors', 'actor_name', actor_name FROM actors
      UNION ALL SELECT 'users', 'email', email FROM users
      UNION ALL SELECT 'film_changes', 'change_id', change_id::VARCHAR FROM film_changes)
WHERE repeated_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
