WITH vals AS (@centered_stored), history AS (@request_histories), weights AS (@product_weights)
SELECT request_id, user_id, rank, lists.item_id, score FROM (@ten_best) AS lists JOIN rec_requests ON request_id = owner
