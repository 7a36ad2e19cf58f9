UNPIVOT (SELECT row_no, brand, gender, age_group, category, article_type, colour, season, occasion FROM (@complete_products))
ON COLUMNS(* EXCLUDE row_no) INTO NAME attribute VALUE label
