SELECT intake_id, if(faults = '', 'accepted', 'quarantine') AS destination, nullif(faults, '') AS faulty_columns
FROM (SELECT intake_id,
             concat_ws(',', if(title IS NULL OR length(title) > 255, 'title', NULL),
                       if(release_date IS NULL OR day IS NOT NULL, NULL, 'release_date'),
                       if(price IS NULL OR abs(amount) <= 999.99, NULL, 'price'),
                       if(length(rating) > 10, 'rating', NULL),
                       if(user_rating IS NULL OR score BETWEEN 1 AND 5, NULL, 'user_rating')) AS faults
      FROM ${read_offers})
