WITH raw AS (@stored_values)
SELECT feature, count(*) AS n_items, count(*) FILTER (raw.x = 0) AS n_zero, count(*) FILTER (c.x = 0) AS n_at_mean,
    min(raw.x) AS min_value, max(raw.x) AS max_value,
    round(avg(raw.x), 9) + 0.0 AS mean_value, round(stddev_pop(raw.x), 9) AS stddev_value
FROM raw JOIN (@centered_values) AS c USING (item_id, feature) GROUP BY feature
