SELECT * FROM (@complete_products) ORDER BY row_no LIMIT 5
