WITH RECURSIVE close_pairs AS MATERIALIZED (@similar_item_pairs),
links AS (SELECT item_a, item_b FROM close_pairs UNION ALL SELECT item_b, item_a FROM close_pairs),
reached AS (
    SELECT DISTINCT item_id, item_id AS other FROM (@stored_values)
    UNION SELECT item_id, item_b FROM reached JOIN links ON other = item_a
)
SELECT item_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY item_id
