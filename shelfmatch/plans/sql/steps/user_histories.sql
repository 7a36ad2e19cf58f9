SELECT user_id AS owner, item_id, rating FROM (@sound_ratings)
