SELECT user_id, item_id, count(*) AS n_ratings FROM (@sound_ratings) GROUP BY ALL
