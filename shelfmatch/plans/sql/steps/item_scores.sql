SELECT owner, item_id, count(*) AS overlap, round(sum(x * weight), 6) + 0.0 AS score
FROM weights JOIN vals USING (feature) GROUP BY owner, item_id
