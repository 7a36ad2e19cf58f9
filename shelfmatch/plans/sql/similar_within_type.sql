WITH raw AS (@stored_values),
queries AS (SELECT item_id, x + 0.0 AS article_type FROM raw WHERE feature = 'article_type'),
vals AS (SELECT item_id, (article_type, feature) AS feature, x FROM (@centered_values) JOIN queries USING (item_id))
SELECT article_type, lists.* FROM (@ten_nearest) AS lists JOIN queries ON queries.item_id = query_id
