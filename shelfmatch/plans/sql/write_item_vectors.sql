SELECT item_id, feature, x AS feature_value FROM (@stored_values)
QUALIFY NOT bool_or(feature = 'ItemID') OVER (PARTITION BY item_id)
