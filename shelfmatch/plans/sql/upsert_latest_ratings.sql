WITH past AS (SELECT user_id, item_id, avg(rating) AS rating FROM (@sound_ratings) GROUP BY ALL), latest AS (
    FROM (@sound_events) QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY given_at DESC, event_id DESC) = 1
)
SELECT user_id, item_id, coalesce(latest.rating, past.rating) AS rating, event_id,
    CASE WHEN event_id IS NULL THEN 'kept' WHEN past.rating IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM past FULL JOIN latest USING (user_id, item_id)
