SELECT release_year, avg_user_rating,
       (avg(avg_user_rating) OVER ())::DECIMAL(24, 10)::DECIMAL(4, 2) AS all_years_avg_rating
FROM ${release_year_summary}
