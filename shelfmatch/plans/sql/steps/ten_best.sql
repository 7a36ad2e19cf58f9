-- Each owner's best items by `weights`, leaving out those in their `history`.
SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY score DESC, item_id))::INT AS rank, item_id, score
FROM (@item_scores) ANTI JOIN history USING (owner, item_id) QUALIFY rank <= 10
