SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND isfinite(rating)
