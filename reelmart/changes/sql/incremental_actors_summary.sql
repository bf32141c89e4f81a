WITH merged_films AS ${merge_film_changes}, merged_credits AS ${merge_credit_changes}
FROM (WITH films AS (FROM merged_films), film_actors AS (FROM merged_credits) FROM ${fct_actors_summary})
