SELECT rating, max(release_date) FILTER (user_rating >= 4.5) AS latest_excellent FROM films GROUP BY ALL
