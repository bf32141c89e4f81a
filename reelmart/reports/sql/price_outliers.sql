WITH placed AS (
    SELECT film_id, rating AS mpaa_rating, price, cume_dist() OVER (PARTITION BY rating ORDER BY price) AS reached
    FROM ${stg_films} WHERE price IS NOT NULL)
SELECT film_id, mpaa_rating, price, min(price) FILTER (reached >= 0.25) OVER peers AS q1,
       min(price) FILTER (reached >= 0.75) OVER peers AS q3, if(price < q1, 'low', 'high') AS side
FROM placed
WINDOW peers AS (PARTITION BY mpaa_rating)
QUALIFY price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
