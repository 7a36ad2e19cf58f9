WITH items AS (SELECT row_number() OVER (ORDER BY row_no) AS item_id, * FROM (@complete_products)),
objects AS (
    SELECT item_id,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
            -- DuckDB would accept NaN, Infinity and trailing commas.
            AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN text END AS object
    FROM (SELECT item_id, article_attributes AS text FROM items)
), labels AS (
    SELECT item_id, attribute, NULL::DOUBLE AS number, text
    FROM items UNPIVOT (text FOR attribute IN (product_name, brand, gender, category, article_type, colour, season, occasion))
    UNION SELECT item_id, 'model_year', model_year, NULL FROM items
    UNION SELECT item_id, 'price', price, NULL FROM items
    UNION SELECT item_id, 'display_categories', NULL, piece
        FROM (SELECT item_id, unnest(string_split(display_categories, ',')) AS piece FROM items) WHERE piece <> ''
    UNION SELECT item_id, 'article_attributes.' || key, NULL, value ->> '$'
        FROM objects, json_each(object) WHERE type = 'VARCHAR' AND list_unique(json_keys(object)) = len(json_keys(object))
)
SELECT item_id, attribute || '=' || (dense_rank() OVER (PARTITION BY attribute ORDER BY number, text) - 1) AS feature,
    1::DOUBLE AS feature_value
FROM labels
