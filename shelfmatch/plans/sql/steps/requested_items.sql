SELECT DISTINCT item_id FROM similar_requests
