-- The entries of every usable stored vector.
SELECT item_id, e.feature, e.feature_value AS x
FROM (SELECT item_id, unnest(features) AS e FROM item_vectors)
WINDOW item AS (PARTITION BY item_id)
QUALIFY count(*) OVER item = count(DISTINCT e.feature) OVER item
    AND bool_and(coalesce(isfinite(e.feature_value), false)) OVER item
