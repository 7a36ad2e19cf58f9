SELECT line_no,
    coalesce(reason, if(line_no < max(line_no) OVER (PARTITION BY item_id, reason), 'superseded', 'ok')) AS status,
    item_id, if(reason IS NULL, n_features, NULL)::INT AS n_features
FROM (@judged_lines)
