SELECT id, first_name, last_name, email, date_of_birth FROM users
