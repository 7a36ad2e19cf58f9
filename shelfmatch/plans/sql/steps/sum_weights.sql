-- The sum profile of each owner in `history`, over the vectors in `vals`.
SELECT owner, feature, coalesce(total / nullif(max(abs(total)) OVER (PARTITION BY owner), 0), 0) AS weight
FROM (SELECT owner, feature, fsum(x * rating) AS total FROM history JOIN vals USING (item_id) GROUP BY owner, feature)
