-- For each of `users`, the first unrated items of `chart`.
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id))::INT AS rank
FROM users, LATERAL (
    SELECT item_id, n_raters FROM chart
    WHERE item_id NOT IN (SELECT item_id FROM (@user_histories) WHERE owner = users.user_id)
    ORDER BY n_raters DESC, item_id LIMIT 10
)
