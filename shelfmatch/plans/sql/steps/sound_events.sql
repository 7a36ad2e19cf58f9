SELECT DISTINCT *, coalesce(rated_at, received_at) AS given_at, make_timestamp(epoch_us(given_at))::DATE AS rated_day
FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND isfinite(rating)
