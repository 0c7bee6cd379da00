FROM users
