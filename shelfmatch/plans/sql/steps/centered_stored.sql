WITH raw AS (@stored_values) SELECT * FROM (@centered_values)
