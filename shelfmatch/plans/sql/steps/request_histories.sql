-- Each request owns its user's stored ratings and its own.
WITH requests AS (@sound_requests)
SELECT request_id AS owner, past.item_id, past.rating FROM requests JOIN (@sound_ratings) AS past USING (user_id)
UNION ALL SELECT request_id, item_id, rating FROM requests
