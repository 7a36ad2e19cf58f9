WITH raw AS (@stored_values) SELECT item_id, feature, x AS ratio FROM (@ratio_values)
