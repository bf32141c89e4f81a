SELECT 'film_changes' AS feed, change_id, epoch_us(changed_at) AS changed, epoch_us(captured_at) AS captured
FROM film_changes
UNION
SELECT 'credit_changes', change_id, epoch_us(changed_at), epoch_us(captured_at) FROM credit_changes
