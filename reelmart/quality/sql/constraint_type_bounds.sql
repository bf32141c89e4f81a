WITH offers AS ${read_offers}
SELECT intake_id, 'title' AS column_name, 'too_long' AS problem, title AS raw_value
FROM offers WHERE length(title) > 255
UNION ALL SELECT intake_id, 'rating', 'too_long', rating FROM offers WHERE length(rating) > 10
UNION ALL SELECT intake_id, 'release_date', 'malformed', release_date
FROM offers WHERE release_date IS NOT NULL AND day IS NULL
UNION ALL SELECT intake_id, 'price', 'malformed', price FROM offers WHERE price IS NOT NULL AND amount IS NULL
UNION ALL SELECT intake_id, 'price', 'too_large', price FROM offers WHERE abs(amount) >= 1000
UNION ALL SELECT intake_id, 'user_rating', 'malformed', user_rating
FROM offers WHERE user_rating IS NOT NULL AND score IS NULL
UNION ALL SELECT intake_id, 'user_rating', 'too_large', user_rating FROM offers WHERE abs(score) >= 10
