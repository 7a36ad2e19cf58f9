SELECT unnest(['binary', 'readable']) AS stored_as, user_id,
    count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, sum(rating) AS rating_sum
FROM (@sound_ratings) GROUP BY user_id
