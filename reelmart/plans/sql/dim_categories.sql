WITH sizes AS (SELECT category_name, count(DISTINCT film_id) AS n FROM ${stg_film_category} GROUP BY ALL)
SELECT category_name, n AS catalog_film_count,
       (SELECT count(DISTINCT n) FROM sizes other WHERE other.n >= sizes.n) AS popularity_rank,
       (100 * n / (SELECT nullif(sum(n), 0) FROM sizes))::DECIMAL(24, 10)::DECIMAL(5, 2) AS catalog_share_percentage
FROM sizes
