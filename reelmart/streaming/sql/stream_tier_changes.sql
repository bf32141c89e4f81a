WITH tiers AS (
    SELECT *, if(present, ['Poor', 'Average', 'Good', 'Excellent']
                          [1 + len([edge FOR edge IN [3.0, 4.0, 4.5] IF user_rating >= edge])], NULL) AS tier
    FROM ${film_states})
SELECT change_id, film_id, changed_at,
       lag(tier) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST) AS old_tier, tier AS new_tier
FROM tiers QUALIFY old_tier <> new_tier
