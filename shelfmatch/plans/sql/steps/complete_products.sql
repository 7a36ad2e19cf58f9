SELECT * FROM products WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)
