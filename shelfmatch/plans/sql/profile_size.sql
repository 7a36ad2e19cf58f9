WITH vals AS (@centered_stored), history AS (@user_histories), weights AS (@product_weights)
SELECT user_id,
    (SELECT count(*) FROM history SEMI JOIN vals USING (item_id) WHERE history.owner = user_id) AS n_ratings,
    count(feature) AS n_features, count(*) FILTER (sign = 0) AS n_erased, count(*) FILTER (log_abs > ln(1e308)) AS n_overflowing
FROM shoppers LEFT JOIN weights ON owner = user_id GROUP BY user_id
