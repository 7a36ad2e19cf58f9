SELECT user_id, item_id, rating, NULL::BIGINT AS event_id FROM (@sound_ratings)
UNION ALL SELECT user_id, item_id, rating, event_id FROM (@sound_events)
