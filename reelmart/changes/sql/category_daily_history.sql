WITH states AS ${film_states},
days AS (SELECT DISTINCT changed_at::DATE AS as_of_date FROM states WHERE changed_at IS NOT NULL),
standing AS (
    SELECT DISTINCT ON (as_of_date, film_id) * FROM days, states
    WHERE changed_at IS NULL OR changed_at::DATE <= as_of_date
    ORDER BY as_of_date, film_id, change_id DESC NULLS LAST)
SELECT as_of_date, category_name, count(DISTINCT film_id) AS total_films,
       avg(price)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_price,
       avg(user_rating)::DECIMAL(24, 10)::DECIMAL(4, 2) AS avg_user_rating
FROM standing JOIN ${stg_film_category} USING (film_id) WHERE present GROUP BY ALL
