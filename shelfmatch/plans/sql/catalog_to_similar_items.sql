WITH vals AS (
    SELECT item_id::VARCHAR AS item_id, feature, code::DOUBLE AS x
    FROM (UNPIVOT (@prepare_catalog) ON COLUMNS(* EXCLUDE item_id) INTO NAME feature VALUE code)
), queries AS (SELECT '11' AS item_id), named AS (
    SELECT (row_number() OVER (ORDER BY record_no))::VARCHAR AS item_id, product_name
    FROM (@read_catalog_csv) WHERE status = 'complete'
)
SELECT query_id, rank, item_id, product_name, score FROM (@ten_nearest) JOIN named USING (item_id) WHERE rank <= 5
