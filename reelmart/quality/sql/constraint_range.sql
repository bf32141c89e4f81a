SELECT intake_id, batch_id, user_rating AS raw_value, if(score < 1, 'low', 'high') AS side
FROM ${read_offers} WHERE score NOT BETWEEN 1 AND 5
