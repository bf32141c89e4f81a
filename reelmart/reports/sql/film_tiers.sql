SELECT film_id, user_rating,
       ['Poor', 'Average', 'Good', 'Excellent'][1 + len([edge FOR edge IN [3.0, 4.0, 4.5] IF user_rating >= edge])]
           AS rating_tier
FROM ${stg_films}
