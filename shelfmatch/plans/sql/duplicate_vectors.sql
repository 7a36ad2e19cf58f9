SELECT item_id, min(item_id) OVER same AS first_item_id, count(*) OVER same AS group_size
FROM (SELECT item_id, list((feature, x + 0.0) ORDER BY feature) AS entries FROM (@stored_values) GROUP BY item_id)
WINDOW same AS (PARTITION BY entries) QUALIFY group_size > 1
