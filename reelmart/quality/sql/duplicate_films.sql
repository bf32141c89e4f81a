SELECT *, min(film_id) OVER copies AS first_film_id, count(*) OVER copies AS group_size
FROM (SELECT film_id,
             upper(replace(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' '), 'ß', 'ss')) AS match_title,
             release_date
      FROM films)
WHERE match_title <> '' AND release_date IS NOT NULL
WINDOW copies AS (PARTITION BY match_title, release_date)
QUALIFY group_size > 1
