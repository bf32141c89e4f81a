SELECT d.primary_category, d.release_year, count(*) AS film_count,
       sum(total_cast_members)::BIGINT AS cast_total, min(category_rating_rank) AS best_category_rank
FROM ${dim_films} d JOIN ${fct_film_ratings} USING (film_id)
GROUP BY ALL
