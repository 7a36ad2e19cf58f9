WITH vals AS (@centered_stored), requests AS (@sound_requests),
history AS (SELECT * FROM (@user_histories) WHERE owner IN (SELECT user_id FROM requests)),
weights AS (@product_weights),
before AS (SELECT request_id, user_id, lists.item_id, rank FROM (@ten_best) AS lists JOIN requests ON owner = user_id),
after AS (@recommend_batch)
SELECT request_id, user_id, item_id, before.rank AS rank_before, after.rank AS rank_after
FROM before FULL JOIN after USING (request_id, user_id, item_id)
