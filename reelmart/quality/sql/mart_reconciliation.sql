WITH totals (check_name, one, other) AS (VALUES
    ('films', (SELECT count(*) FROM films), (SELECT count(*) FROM ${fct_film_ratings})),
    ('actors', (SELECT count(*) FROM actors), (SELECT count(*) FROM ${dim_actors})),
    ('credits', (SELECT count(*) FROM film_actors), (SELECT sum(total_cast_members) FROM ${dim_films})),
    ('credits_by_actor', (SELECT sum(total_actors) FROM ${fct_films}),
                         (SELECT sum(total_films) FROM ${fct_actors_summary})),
    ('genre_links', (SELECT count(*) FROM film_category), (SELECT sum(total_genres) FROM ${dim_films})),
    ('genre_films', (SELECT sum(catalog_film_count) FROM ${dim_categories}),
                    (SELECT sum(total_films) FROM ${fct_category_summary})))
SELECT check_name, coalesce(one, 0)::BIGINT AS left_total, coalesce(other, 0)::BIGINT AS right_total,
       left_total - right_total AS difference
FROM totals
