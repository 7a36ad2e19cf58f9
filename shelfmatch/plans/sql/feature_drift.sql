WITH entries AS (
    SELECT feature, stored.x AS before, exported.x AS after
    FROM (@stored_values) AS stored FULL JOIN (@export_values) AS exported USING (item_id, feature)
), gaps AS (
    SELECT feature, abs(count(*) FILTER (before <= x) / nullif(count(before), 0)
        - count(*) FILTER (after <= x) / nullif(count(after), 0)) AS gap
    FROM entries JOIN (SELECT DISTINCT feature, unnest([before, after]) AS x FROM entries) USING (feature)
    GROUP BY feature, x
)
SELECT feature, count(before) AS n_old, count(after) AS n_new, count(before = after) AS n_both,
    count(*) FILTER (before <> after) AS n_changed,
    (SELECT round(max(gap), 9) FROM gaps WHERE gaps.feature = entries.feature) AS distance
FROM entries GROUP BY feature
