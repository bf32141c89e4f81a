SELECT row_number() OVER (ORDER BY intake_id) AS film_id, typed.*
FROM ${typed_offers} typed JOIN film_intake USING (intake_id)
WHERE batch_id NOT IN (SELECT batch_id FROM film_intake JOIN ${stream_intake_quarantine} USING (intake_id)
                       WHERE destination = 'quarantine')
