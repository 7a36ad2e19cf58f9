WITH raw AS (@export_values), vals AS (@centered_values), queries AS (SELECT 23832 AS item_id)
SELECT * FROM (@ten_nearest)
