SELECT actor_id, actor_name, split_part(actor_name, ' ', 1) AS first_name,
       split_part(actor_name, ' ', 2) AS last_name
FROM actors
