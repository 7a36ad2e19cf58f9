SELECT item_id,
    max(x) FILTER (feature = 'brand') AS brand,
    max(x) FILTER (feature = 'gender') AS gender,
    max(x) FILTER (feature = 'category') AS category,
    max(x) FILTER (feature = 'article_type') AS article_type,
    max(x) FILTER (feature = 'colour') AS colour,
    max(x) FILTER (feature = 'season') AS season,
    max(x) FILTER (feature = 'occasion') AS occasion,
    max(x) FILTER (feature = 'model_year') AS model_year,
    max(x) FILTER (feature = 'price') AS price,
    max(x) FILTER (feature = 'fabric') AS fabric,
    (count(*) - list_count([brand, gender, category, article_type, colour, season, occasion, model_year, price, fabric]))::INT AS n_other
FROM (@export_values) GROUP BY item_id
