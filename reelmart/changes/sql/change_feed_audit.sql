WITH changes AS (
    SELECT DISTINCT 'film_changes' AS feed, change_id, film_id, NULL::BIGINT AS actor_id, op, changed_at, captured_at,
           film_id IN (SELECT film_id FROM films) AS copied
    FROM film_changes
    UNION ALL
    SELECT DISTINCT 'credit_changes', change_id, film_id, actor_id, op, changed_at, captured_at,
           EXISTS (FROM film_actors a WHERE a.film_id = c.film_id AND a.actor_id = c.actor_id)
    FROM credit_changes c
), replayed AS (
    SELECT *, coalesce(lag(op <> 'delete') OVER (subject ORDER BY change_id), copied) AS was_present,
           min(captured_at) OVER (subject ORDER BY change_id DESC) < captured_at AS overtaken
    FROM changes
    WINDOW subject AS (PARTITION BY feed, film_id, actor_id)
), credits_then AS (
    SELECT DISTINCT ON (d.change_id, c.actor_id) d.change_id, c.op
    FROM film_changes d
    JOIN (FROM credit_changes UNION ALL BY NAME SELECT *, 'insert' AS op FROM film_actors) c
        ON c.film_id = d.film_id AND coalesce(c.changed_at <= d.changed_at, true)
    WHERE d.op = 'delete'
    ORDER BY d.change_id, c.actor_id, c.change_id DESC NULLS LAST
), findings AS (
    SELECT *, 'duplicate_key' AS finding FROM replayed WHERE op = 'insert' AND was_present
    UNION ALL SELECT *, 'missing_row' FROM replayed WHERE op <> 'insert' AND NOT was_present
    UNION ALL SELECT *, 'overtaken' FROM replayed WHERE overtaken
    UNION ALL SELECT *, 'still_credited' FROM replayed
        WHERE feed = 'film_changes' AND change_id IN (SELECT change_id FROM credits_then WHERE op <> 'delete')
)
SELECT feed, change_id, finding, film_id, actor_id, op FROM findings
