WITH codes AS (
    SELECT item_id, row_no,
        (dense_rank() OVER (ORDER BY r.product_name) - 1)::INT AS product_name,
        (dense_rank() OVER (ORDER BY r.brand) - 1)::INT AS brand,
        (dense_rank() OVER (ORDER BY r.gender) - 1)::INT AS gender,
        (dense_rank() OVER (ORDER BY r.category) - 1)::INT AS category,
        (dense_rank() OVER (ORDER BY r.article_type) - 1)::INT AS article_type,
        (dense_rank() OVER (ORDER BY r.colour) - 1)::INT AS colour,
        (dense_rank() OVER (ORDER BY r.season) - 1)::INT AS season,
        (dense_rank() OVER (ORDER BY r.occasion) - 1)::INT AS occasion,
        (dense_rank() OVER (ORDER BY r.model_year) - 1)::INT AS model_year,
        (dense_rank() OVER (ORDER BY r.price) - 1)::INT AS price
    FROM (@assign_item_ids) AS r
)
SELECT item_id, row_no, list({feature: feature, feature_value: code::DOUBLE} ORDER BY feature) AS features
FROM (UNPIVOT codes ON COLUMNS(* EXCLUDE (item_id, row_no)) INTO NAME feature VALUE code) GROUP BY ALL
