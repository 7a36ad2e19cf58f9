SELECT DISTINCT event_id, user_id, item_id, n_ratings IS NOT NULL AS already_rated
FROM rating_events LEFT JOIN (@seen_items) USING (user_id, item_id)
