SELECT snapshot_date, count(*) AS rows_received, count(DISTINCT film_id) AS rows_written,
       row_number() OVER (ORDER BY snapshot_date DESC) <= 3 AS kept, if(kept, rows_written, 0) AS rows_stored
FROM film_snapshots GROUP BY snapshot_date
