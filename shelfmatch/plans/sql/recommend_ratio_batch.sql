WITH raw AS (@stored_values), vals AS (@ratio_values),
history AS (SELECT * FROM (@user_histories) WHERE owner IN (SELECT user_id FROM rec_requests)),
weights AS (@product_weights)
SELECT owner AS user_id, rank, item_id, score FROM (@ten_best)
