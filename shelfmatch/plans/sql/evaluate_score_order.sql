WITH scored AS (
    SELECT event_id, user_id, rating, score
    FROM (@sound_events) JOIN (@score_user_item_pairs) USING (user_id, item_id) WHERE score IS NOT NULL
)
SELECT high.user_id, count(DISTINCT high.event_id) AS n_events, count(low.event_id) AS n_pairs,
    count(*) FILTER (high.score > low.score) AS n_concordant, count(*) FILTER (high.score = low.score) AS n_tied,
    (n_concordant + n_tied / 2) / nullif(n_pairs, 0) AS concordance
FROM scored AS high LEFT JOIN scored AS low ON high.user_id = low.user_id AND high.rating > low.rating
GROUP BY high.user_id
