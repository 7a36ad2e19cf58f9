WITH before AS (
    SELECT item_id, list({feature: feature, feature_value: x} ORDER BY feature) AS features FROM (@stored_values) GROUP BY item_id
), after AS (
    SELECT item_id, list({feature: feature, feature_value: x} ORDER BY feature) AS features FROM (@export_values) GROUP BY item_id
)
SELECT item_id,
    CASE WHEN before.features IS NULL THEN 'inserted'
        WHEN after.features IS NULL THEN 'kept'
        WHEN before.features = after.features THEN 'unchanged'
        ELSE 'updated' END AS action,
    coalesce(after.features, before.features) AS features
FROM before FULL JOIN after USING (item_id)
