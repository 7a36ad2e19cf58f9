SELECT item_id, feature, round(x, 9) + 0.0 AS centered FROM (@centered_stored)
