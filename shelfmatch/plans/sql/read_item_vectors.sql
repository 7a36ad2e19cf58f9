SELECT item_id, feature, x AS feature_value FROM (@export_values)
