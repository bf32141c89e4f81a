SELECT intake_id, batch_id, title, row_number() OVER (ORDER BY intake_id) AS receipt_no FROM film_intake
