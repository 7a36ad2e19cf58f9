WITH history AS (@user_histories),
weights AS (WITH vals AS (@centered_stored) SELECT * FROM (@product_weights)),
raw AS (SELECT * FROM (@export_values) ANTI JOIN item_vectors USING (item_id)), vals AS (@centered_values)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, owner))::INT AS rank, owner AS user_id, score
FROM (@item_scores) ANTI JOIN history USING (owner, item_id) QUALIFY rank <= 10
