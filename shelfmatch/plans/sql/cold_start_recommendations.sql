WITH vals AS (@centered_stored), history AS (@user_histories), users AS (
    SELECT user_id, if(count(feature) = 0, 'no_profile', 'zero_profile') AS reason
    FROM shoppers LEFT JOIN (@product_weights) ON owner = user_id GROUP BY user_id HAVING count(*) FILTER (sign <> 0) = 0
), chart AS (SELECT * FROM (@rater_counts) SEMI JOIN vals USING (item_id))
SELECT user_id, reason, rank, item_id, n_raters FROM (@ten_popular)
