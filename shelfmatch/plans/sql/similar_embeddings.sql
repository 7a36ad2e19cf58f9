WITH vals AS (
    SELECT vec_id AS item_id, generate_subscripts(embedding, 1) AS feature, unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(v), false) FOR v IN embedding])
), queries AS (SELECT vec_id AS item_id FROM embeddings)
SELECT * FROM (@ten_nearest) WHERE rank <= 5
