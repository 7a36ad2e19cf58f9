WITH raw AS (@stored_values)
SELECT item_id, count(*)::INT AS n_features, avg(raw.x) AS mean_value, sqrt(sum(raw.x * raw.x)) AS raw_norm,
    sqrt(sum(c.x * c.x)) AS centered_norm, bool_and(raw.x = 0) AS zero_raw, min(raw.x) = max(raw.x) AS zero_centered
FROM raw JOIN (@centered_values) AS c USING (item_id, feature) GROUP BY item_id
