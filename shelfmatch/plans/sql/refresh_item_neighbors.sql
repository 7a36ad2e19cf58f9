WITH queries AS (@requested_items),
before AS (WITH vals AS (@centered_stored) SELECT * FROM (@ten_nearest)),
after AS (WITH raw AS (@merged_values), vals AS (@centered_values) SELECT * FROM (@ten_nearest))
SELECT query_id, item_id, before.rank AS old_rank, after.rank AS new_rank, after.score AS new_score
FROM before FULL JOIN after USING (query_id, item_id)
