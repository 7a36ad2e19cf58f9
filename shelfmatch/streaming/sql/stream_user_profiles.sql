WITH vals AS (@centered_stored), history AS (SELECT user_id AS owner, item_id, rating FROM (@append_ratings))
SELECT owner AS user_id, feature, n_factors, weight FROM (@product_weights)
