WITH vals AS (@centered_stored), queries AS (SELECT 23832 AS item_id)
SELECT * REPLACE (round(dot, 6) + 0.0 AS dot) FROM (@cosine_pairs)
