SELECT DISTINCT * EXCLUDE (op, captured_at) REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at),
       op <> 'delete' AS present
FROM film_changes
UNION ALL BY NAME
SELECT *, true AS present FROM films
