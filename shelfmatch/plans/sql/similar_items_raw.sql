WITH vals AS (SELECT item_id::VARCHAR AS item_id, feature, x FROM (@export_values)), queries AS (SELECT '11' AS item_id)
SELECT * FROM (@ten_nearest) WHERE rank <= 5
