WITH vals AS (@centered_stored), requests AS (@sound_requests), history AS (
    SELECT * FROM (@user_histories) WHERE owner IN (SELECT user_id FROM requests)
    UNION ALL SELECT user_id, item_id, rating FROM requests
), weights AS (@product_weights)
SELECT owner AS user_id, rank, item_id, score FROM (@ten_best)
