SELECT * EXCLUDE (given_rating) FROM cleaned
