WITH raw AS (@export_values), vals AS (@centered_values),
history AS (SELECT * FROM (@user_histories) WHERE owner = 50 UNION ALL SELECT 50, 23832, 4),
weights AS (@product_weights)
SELECT owner AS user_id, rank, item_id, score FROM (@ten_best)
