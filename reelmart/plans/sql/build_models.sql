WITH models (model_name, row_count, filled) AS (
    SELECT 'stg_films', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${stg_films})
    UNION ALL SELECT 'stg_actors', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${stg_actors})
    UNION ALL SELECT 'stg_film_actors', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${stg_film_actors})
    UNION ALL SELECT 'stg_film_category', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${stg_film_category})
    UNION ALL SELECT 'int_films_actors', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${int_films_actors})
    UNION ALL SELECT 'dim_films', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${dim_films})
    UNION ALL SELECT 'dim_actors', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${dim_actors})
    UNION ALL SELECT 'dim_categories', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${dim_categories})
    UNION ALL SELECT 'fct_film_ratings', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${fct_film_ratings})
    UNION ALL SELECT 'fct_films', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${fct_films})
    UNION ALL SELECT 'fct_actors_summary', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${fct_actors_summary})
    UNION ALL SELECT 'fct_category_summary', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM ${fct_category_summary}))
SELECT model_name,
       CASE model_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
       if(layer = 'marts', 'table', 'view') AS stored_as, row_count, len(filled)::INT AS column_count,
       (row_count * column_count - list_sum(filled))::BIGINT AS null_cells
FROM models
