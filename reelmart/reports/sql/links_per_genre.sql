SELECT category_name, count(*) AS links FROM ${stg_film_category} GROUP BY ALL
