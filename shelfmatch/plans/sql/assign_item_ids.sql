SELECT row_number() OVER (ORDER BY row_no) AS item_id, * EXCLUDE (age_group, article_attributes, display_categories)
FROM (@complete_products)
