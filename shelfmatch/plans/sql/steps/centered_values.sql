-- The entries of `raw`, less the mean of their own vector.
SELECT item_id, feature, if(min(x) OVER item = max(x) OVER item, 0, x - avg(x) OVER item) AS x
FROM raw WINDOW item AS (PARTITION BY item_id)
