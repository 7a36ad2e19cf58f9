WITH items AS (@assign_item_ids), pairs AS (
    SELECT q.item_id AS query_id, i.item_id, i.product_name,
        (q.product_name = i.product_name)::INT
        + (q.brand = i.brand)::INT
        + (q.gender = i.gender)::INT
        + (q.category = i.category)::INT
        + (q.article_type = i.article_type)::INT
        + (q.colour = i.colour)::INT
        + (q.season = i.season)::INT
        + (q.occasion = i.occasion)::INT
        + (q.model_year = i.model_year)::INT
        + (q.price = i.price)::INT AS n_matches,
        n_matches / 10 AS score
    FROM items AS q JOIN items AS i ON q.item_id = 11 AND i.item_id <> 11 WHERE n_matches > 0
)
SELECT query_id, rank, item_id, product_name, n_matches, score FROM (@ranked_pairs) WHERE rank <= 10
