SELECT rating, min(release_date) AS first_release, max(release_date) AS latest_release,
       min(price) AS lowest_price, max(price) AS highest_price
FROM ${stg_films} GROUP BY ALL
