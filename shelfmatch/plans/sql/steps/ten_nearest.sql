WITH pairs AS (@cosine_pairs) SELECT query_id, rank, item_id, score FROM (@ranked_pairs) WHERE rank <= 10
