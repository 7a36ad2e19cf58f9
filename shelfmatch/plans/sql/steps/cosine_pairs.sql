-- Each item of `queries` against every other vector in `vals`.
WITH normed AS (SELECT *, sqrt(sum(x * x) OVER (PARTITION BY item_id)) AS norm FROM vals QUALIFY norm > 0),
asked AS MATERIALIZED (SELECT * FROM normed SEMI JOIN queries USING (item_id))
SELECT q.item_id AS query_id, i.item_id, count(*) AS overlap, sum(q.x * i.x) AS dot,
    q.norm AS query_norm, i.norm AS item_norm, round(dot / (q.norm * i.norm), 9) + 0.0 AS score
FROM asked AS q JOIN normed AS i USING (feature)
WHERE q.item_id <> i.item_id
GROUP BY q.item_id, i.item_id, q.norm, i.norm
