WITH codes AS (
    SELECT row_no,
        if(p.product_name IS NULL, NULL, dense_rank() OVER (ORDER BY p.product_name) - 1) AS product_name,
        if(p.brand IS NULL, NULL, dense_rank() OVER (ORDER BY p.brand) - 1) AS brand,
        if(p.gender IS NULL, NULL, dense_rank() OVER (ORDER BY p.gender) - 1) AS gender,
        if(p.category IS NULL, NULL, dense_rank() OVER (ORDER BY p.category) - 1) AS category,
        if(p.article_type IS NULL, NULL, dense_rank() OVER (ORDER BY p.article_type) - 1) AS article_type,
        if(p.colour IS NULL, NULL, dense_rank() OVER (ORDER BY p.colour) - 1) AS colour,
        if(p.season IS NULL, NULL, dense_rank() OVER (ORDER BY p.season) - 1) AS season,
        if(p.occasion IS NULL, NULL, dense_rank() OVER (ORDER BY p.occasion) - 1) AS occasion,
        if(p.model_year IS NULL, NULL, dense_rank() OVER (ORDER BY p.model_year) - 1) AS model_year,
        if(p.price IS NULL, NULL, dense_rank() OVER (ORDER BY p.price) - 1) AS price
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM products) AS p
), lists AS (
    SELECT row_no, list({feature: feature, feature_value: code::DOUBLE} ORDER BY feature) AS features
    FROM (UNPIVOT codes ON COLUMNS(* EXCLUDE row_no) INTO NAME feature VALUE code) GROUP BY row_no
)
SELECT row_no, coalesce(features, []) AS features FROM products LEFT JOIN lists USING (row_no)
