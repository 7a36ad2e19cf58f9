WITH vals AS (@centered_stored), queries AS (@sound_requests),
past AS (SELECT user_id, item_id, avg(rating) AS stars FROM (@sound_ratings) GROUP BY ALL), nearest AS (
    SELECT request_id, score, stars
    FROM queries JOIN (@cosine_pairs) AS pairs ON queries.item_id = query_id
    JOIN past ON past.user_id = queries.user_id AND past.item_id = pairs.item_id
    WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, pairs.item_id) <= 10
)
SELECT request_id, user_id, item_id, rating, count(score)::INT AS n_neighbors, sum(score * stars) / sum(score) AS predicted
FROM queries LEFT JOIN nearest USING (request_id) GROUP BY ALL
