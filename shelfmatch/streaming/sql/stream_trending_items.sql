SELECT rated_day, (row_number() OVER (PARTITION BY rated_day ORDER BY count(*) DESC, item_id))::INT AS rank,
    item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (@sound_events) GROUP BY rated_day, item_id QUALIFY rank <= 10
