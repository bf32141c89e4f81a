SELECT id, string_split(email, '@')[1] AS mailbox, string_split(email || '@', '@')[2] AS domain FROM users
