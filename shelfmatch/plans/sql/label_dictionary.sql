WITH items AS (@assign_item_ids), labels AS (
    FROM (UNPIVOT (SELECT * EXCLUDE (item_id, row_no, model_year, price) FROM items) ON COLUMNS(*)
          INTO NAME attribute VALUE text_label)
    UNION BY NAME
    FROM (UNPIVOT (SELECT model_year::DOUBLE AS model_year, price FROM items) ON COLUMNS(*)
          INTO NAME attribute VALUE number_label)
)
SELECT attribute, (row_number() OVER (PARTITION BY attribute ORDER BY text_label, number_label) - 1)::INT AS code,
    text_label, number_label
FROM labels
