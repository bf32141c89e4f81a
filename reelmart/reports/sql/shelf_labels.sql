SELECT film_id, title, primary_category, coalesce(rating, 'N/A') AS rating FROM ${categorized_films}
