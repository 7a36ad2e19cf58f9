WITH raw AS (
    SELECT {id: item_id, arrived: false, line_no: 0} AS item_id, feature, x
    FROM (@stored_values) SEMI JOIN similar_requests USING (item_id)
    UNION ALL SELECT {id: item_id, arrived: true, line_no: line_no}, feature, x FROM (@line_values)
), vals AS (@centered_values), queries AS (SELECT item_id FROM raw WHERE NOT item_id.arrived)
SELECT p.item_id.line_no, p.query_id.id AS query_id, p.item_id.id AS item_id, score
FROM (@cosine_pairs) AS p WHERE p.item_id.arrived AND p.item_id.id <> p.query_id.id AND score >= 0.95
