SELECT event_id, user_id, item_id, rating, rated_day, epoch_us(received_at) - epoch_us(given_at) > 86400000000 AS late
FROM (@sound_events)
