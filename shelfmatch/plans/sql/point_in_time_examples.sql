WITH vals AS (@centered_stored), events AS (@sound_events),
given AS (
    SELECT user_id, item_id, rating, received_at AS given_at FROM events
    UNION ALL SELECT user_id, item_id, rating, '-infinity'::TIMESTAMPTZ FROM (@sound_ratings)
), history AS (
    SELECT event_id AS owner, given.item_id, given.rating, given.item_id = events.item_id AS is_same
    FROM events JOIN given USING (user_id) WHERE given.given_at < received_at
), weights AS (@product_weights),
by_user AS (SELECT owner AS event_id, count(*) AS n, avg(rating) AS mean, bool_or(is_same) AS seen FROM history GROUP BY owner),
by_item AS (
    SELECT event_id, count(*) AS n, avg(given.rating) AS mean
    FROM events JOIN given USING (item_id) WHERE given.given_at < received_at GROUP BY event_id
), scores AS (
    SELECT event_id, round(sum(x * weight), 6) + 0.0 AS score
    FROM events JOIN vals USING (item_id) JOIN weights ON owner = event_id AND weights.feature = vals.feature
    GROUP BY event_id
)
SELECT event_id, user_id, item_id, rating, coalesce(by_user.n, 0) AS n_user_ratings, by_user.mean AS user_mean,
    coalesce(by_item.n, 0) AS n_item_ratings, by_item.mean AS item_mean, coalesce(seen, false) AS seen, score
FROM events LEFT JOIN by_user USING (event_id) LEFT JOIN by_item USING (event_id) LEFT JOIN scores USING (event_id)
