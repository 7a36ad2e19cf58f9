SELECT item_id, count(DISTINCT user_id) AS n_raters FROM (@sound_ratings) GROUP BY item_id
