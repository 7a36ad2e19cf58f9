WITH vals AS (@centered_stored), queries AS (SELECT item_id FROM item_vectors)
SELECT query_id AS item_a, item_id AS item_b, overlap, score FROM (@cosine_pairs) WHERE query_id < item_id AND score >= 0.9999
