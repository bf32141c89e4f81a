-- The offered films with their date and numbers read. A number is cut after three places, which
-- rounds the same, and one too long for any decimal becomes a million with its sign.
WITH texts AS (
    SELECT *, trim(release_date, ' ') AS d,
           nullif(regexp_extract(price, '^ *([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1), '') AS p,
           nullif(regexp_extract(user_rating, '^ *([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1), '') AS s
    FROM film_intake)
SELECT * EXCLUDE (d, p, s),
       if(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND d >= '0001', try_cast(d AS DATE), NULL) AS day,
       round(coalesce(try_cast(p AS DECIMAL(38, 3)), sign(p::DOUBLE) * 1000000), 2) AS amount,
       round(coalesce(try_cast(s AS DECIMAL(38, 3)), sign(s::DOUBLE) * 1000000), 1) AS score
FROM texts
