WITH raw AS (@export_values), versions AS (
    SELECT item_id, max(line_no) AS line_no, count(*) AS n_versions FROM (@judged_lines) WHERE reason IS NULL GROUP BY item_id
)
SELECT item_id, line_no, n_versions, list({feature: feature, feature_value: raw.x} ORDER BY feature) AS features,
    avg(raw.x) AS mean_value, sqrt(sum(c.x * c.x)) AS centered_norm
FROM versions JOIN raw USING (item_id) JOIN (@centered_values) AS c USING (item_id, feature) GROUP BY ALL
