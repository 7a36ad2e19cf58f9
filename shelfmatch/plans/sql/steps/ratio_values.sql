-- The entries of `raw`, divided by the mean of their own vector.
SELECT item_id, feature, x / mean AS x
FROM (SELECT *, avg(x) OVER (PARTITION BY item_id) AS mean FROM raw) WHERE mean <> 0
