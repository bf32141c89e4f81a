WITH merged_films AS ${merge_film_changes}
FROM (WITH films AS (FROM merged_films) FROM ${fct_category_summary})
