WITH items AS (
    SELECT false AS is_new, row_no AS place, * FROM (@complete_products)
    UNION ALL BY NAME
    SELECT true AS is_new, record_no AS place, * FROM (@read_catalog_csv) WHERE status = 'complete'
), keyed AS (
    SELECT is_new, place,
        (bool_and(is_new) OVER (PARTITION BY product_name), product_name) AS product_name_key,
        (bool_and(is_new) OVER (PARTITION BY brand), brand) AS brand_key,
        (bool_and(is_new) OVER (PARTITION BY gender), gender) AS gender_key,
        (bool_and(is_new) OVER (PARTITION BY category), category) AS category_key,
        (bool_and(is_new) OVER (PARTITION BY article_type), article_type) AS article_type_key,
        (bool_and(is_new) OVER (PARTITION BY colour), colour) AS colour_key,
        (bool_and(is_new) OVER (PARTITION BY season), season) AS season_key,
        (bool_and(is_new) OVER (PARTITION BY occasion), occasion) AS occasion_key,
        (bool_and(is_new) OVER (PARTITION BY model_year), model_year) AS model_year_key,
        (bool_and(is_new) OVER (PARTITION BY price), price) AS price_key
    FROM items
)
SELECT row_number() OVER (ORDER BY is_new, place) AS item_id, is_new,
    (dense_rank() OVER (ORDER BY product_name_key) - 1)::INT AS product_name,
    (dense_rank() OVER (ORDER BY brand_key) - 1)::INT AS brand,
    (dense_rank() OVER (ORDER BY gender_key) - 1)::INT AS gender,
    (dense_rank() OVER (ORDER BY category_key) - 1)::INT AS category,
    (dense_rank() OVER (ORDER BY article_type_key) - 1)::INT AS article_type,
    (dense_rank() OVER (ORDER BY colour_key) - 1)::INT AS colour,
    (dense_rank() OVER (ORDER BY season_key) - 1)::INT AS season,
    (dense_rank() OVER (ORDER BY occasion_key) - 1)::INT AS occasion,
    (dense_rank() OVER (ORDER BY model_year_key) - 1)::INT AS model_year,
    (dense_rank() OVER (ORDER BY price_key) - 1)::INT AS price
FROM keyed
