WITH vals AS (@centered_stored), history AS (@user_histories), weights AS (@product_weights),
pairs AS (SELECT DISTINCT user_id AS owner, item_id FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT owner AS user_id, item_id, count(weight) AS overlap, round(sum(x * weight), 6) + 0.0 AS score
FROM pairs LEFT JOIN vals USING (item_id) LEFT JOIN weights USING (owner, feature) GROUP BY owner, item_id
