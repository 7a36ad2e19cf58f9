WITH checked AS (
    SELECT user_id, item_id,
        CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing_id'
            WHEN rating IS NULL OR isnan(rating) OR rating < 1 OR rating > 5 THEN 'bad_rating'
            WHEN user_id NOT IN (SELECT user_id FROM shoppers) THEN 'unknown_user'
            WHEN item_id NOT IN (SELECT item_id FROM item_vectors) THEN 'unknown_item'
            WHEN item_id NOT IN (SELECT item_id FROM (@stored_values)) THEN 'unusable_vector' END AS defect
    FROM ratings
), judged AS (
    SELECT *, coalesce(defect, if(count(*) OVER (PARTITION BY user_id, item_id, defect) > 1, 'repeated_pair', 'ok')) AS verdict
    FROM checked
), verdicts AS (
    SELECT unnest(['missing_id', 'bad_rating', 'unknown_user', 'unknown_item', 'unusable_vector', 'repeated_pair', 'ok']) AS verdict
)
SELECT verdict, count(judged.verdict) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM verdicts LEFT JOIN judged USING (verdict) GROUP BY verdict
