WITH nights AS (
    SELECT snapshot_date, count(DISTINCT film_id) AS film_count, count(*) - film_count AS extra_rows,
           count(DISTINCT film_id) FILTER (release_date IS NULL) AS null_dates,
           count(DISTINCT film_id) FILTER (price IS NULL) AS null_prices,
           count(DISTINCT film_id) FILTER (rating IS NULL) AS null_certificates,
           count(DISTINCT film_id) FILTER (user_rating IS NULL) AS null_scores
    FROM film_snapshots GROUP BY snapshot_date)
SELECT n.*,
       (100 * (n.film_count - p.film_count) / p.film_count)::DECIMAL(30, 10)::DECIMAL(20, 2) AS size_change_percentage,
       coalesce(n.extra_rows > 0 OR 10 * abs(n.film_count - p.film_count) > p.film_count
                OR 20 * greatest(abs(n.null_dates * p.film_count - p.null_dates * n.film_count),
                                 abs(n.null_prices * p.film_count - p.null_prices * n.film_count),
                                 abs(n.null_certificates * p.film_count - p.null_certificates * n.film_count),
                                 abs(n.null_scores * p.film_count - p.null_scores * n.film_count))
                   > n.film_count * p.film_count, false) AS alert
FROM nights n ASOF LEFT JOIN nights p ON n.snapshot_date > p.snapshot_date
