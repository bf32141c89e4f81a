SELECT intake_id, title, day AS release_date, try_cast(amount AS DECIMAL(5, 2)) AS price, rating,
       try_cast(score AS DECIMAL(2, 1)) AS user_rating
FROM ${read_offers}
