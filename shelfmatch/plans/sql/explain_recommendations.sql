WITH vals AS (@centered_stored), history AS (@request_histories), weights AS (@product_weights), terms AS (
    SELECT *, round(x * weight, 6) + 0.0 AS contribution
    FROM (@ten_best) JOIN vals USING (item_id) JOIN weights USING (owner, feature)
)
SELECT owner AS request_id, rank, item_id, score,
    (row_number() OVER (PARTITION BY owner, item_id ORDER BY abs(contribution) DESC, feature))::INT AS reason_rank,
    feature, contribution
FROM terms QUALIFY reason_rank <= 3
