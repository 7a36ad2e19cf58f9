SELECT item_id, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM item_vectors LEFT JOIN (@sound_ratings) USING (item_id) GROUP BY item_id
