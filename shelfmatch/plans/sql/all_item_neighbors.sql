WITH vals AS (@centered_stored), queries AS (SELECT item_id FROM item_vectors)
SELECT * FROM (@ten_nearest)
