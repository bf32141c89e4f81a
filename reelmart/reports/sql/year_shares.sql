SELECT year(release_date)::INT AS release_year, count(*) AS film_count,
       (100 * count(*) / (SELECT count(*) FROM films))::DECIMAL(24, 10)::DECIMAL(5, 2) AS catalog_share_percentage
FROM films GROUP BY release_year
