WITH vals AS (@stored_values), queries AS (@requested_items),
pairs AS (SELECT * FROM (@cosine_pairs) WHERE overlap >= 2 AND score > 0)
SELECT query_id, rank, item_id, score, overlap FROM (@ranked_pairs) WHERE rank <= 5
