WITH vals AS (@centered_stored), history AS (@user_histories)
SELECT owner AS user_id, feature, n_factors, sign, round(p.log_abs, 6) + 0.0 AS log_abs,
    CASE WHEN sign = 0 THEN 0 WHEN abs(p.log_abs) <= 700 THEN sign * exp(p.log_abs) END AS raw_weight, weight
FROM (@product_weights) AS p
