WITH vals AS (
    SELECT item_id, feature, if(min(x) OVER f = max(x) OVER f, 0, (x - avg(x) OVER f) / stddev_pop(x) OVER f) AS x
    FROM (@stored_values) WINDOW f AS (PARTITION BY feature)
), queries AS (@requested_items)
SELECT * FROM (@ten_nearest)
