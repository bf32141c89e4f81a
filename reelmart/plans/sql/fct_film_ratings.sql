SELECT f.film_id, title, release_date, f.release_year, f.rating AS mpaa_rating, f.primary_category,
       f.price AS rental_price, f.user_rating, rating_tier,
       overall.score_rank AS overall_rating_rank, in_genre.score_rank AS category_rating_rank,
       place AS rank_in_release_year,
       (avg(f.user_rating) OVER genre)::DECIMAL(24, 10)::DECIMAL(4, 2) AS category_avg_rating,
       (f.user_rating - avg(f.user_rating) OVER genre)::DECIMAL(24, 10)::DECIMAL(4, 2)
           AS rating_vs_category_benchmark,
       quartile AS rating_quartile, certificate_avg_price AS mpaa_tier_avg_price
FROM ${categorized_films} f
JOIN ${score_ranks} overall USING (film_id)
JOIN ${score_ranks_in_genre} in_genre USING (film_id)
JOIN ${places_in_release_year} USING (film_id)
JOIN ${score_quartiles} USING (film_id)
JOIN ${certificate_price_benchmarks} USING (film_id)
WINDOW genre AS (PARTITION BY f.primary_category)
