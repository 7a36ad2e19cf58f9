WITH vals AS (@centered_stored), queries AS (@sound_requests), offers AS (
    SELECT request_id, user_id, pairs.* FROM queries JOIN (@cosine_pairs) AS pairs ON queries.item_id = query_id
)
SELECT request_id, user_id, query_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id))::INT AS rank, item_id, score
FROM offers ANTI JOIN (@sound_ratings) USING (user_id, item_id) QUALIFY rank <= 10
