WITH copies AS (SELECT DISTINCT * FROM film_snapshots),
nights AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM copies GROUP BY snapshot_date),
cells AS (FROM nights, (SELECT DISTINCT film_id FROM copies) WHERE previous_date IS NOT NULL),
compared AS (
    SELECT c.*, o.film_id IS NOT NULL AS was_there, n.film_id IS NOT NULL AS is_there,
           concat_ws(',', if(o.title IS DISTINCT FROM n.title, 'title', NULL),
                     if(o.release_date IS DISTINCT FROM n.release_date, 'release_date', NULL),
                     if(o.price IS DISTINCT FROM n.price, 'price', NULL),
                     if(o.rating IS DISTINCT FROM n.rating, 'rating', NULL),
                     if(o.user_rating IS DISTINCT FROM n.user_rating, 'user_rating', NULL)) AS edits
    FROM cells c
    LEFT JOIN copies o ON o.film_id = c.film_id AND o.snapshot_date = c.previous_date
    LEFT JOIN copies n ON n.film_id = c.film_id AND n.snapshot_date = c.snapshot_date)
SELECT snapshot_date, film_id, previous_date,
       CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'changed' END AS change_type,
       if(was_there AND is_there, edits, NULL) AS changed_columns
FROM compared WHERE edits <> ''
