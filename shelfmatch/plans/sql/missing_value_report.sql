WITH spelled AS (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM products)),
cells AS (
    SELECT attribute, value IS NULL AS missing, 13 - count(value) OVER (PARTITION BY row_no) AS gaps
    FROM spelled UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT attribute, count(*) FILTER (missing) AS n_missing, count(*) FILTER (missing AND gaps = 1) AS n_only_gap,
    attribute IN ('age_group', 'article_attributes', 'display_categories') AS dropped_later
FROM (SELECT column_name AS attribute FROM (DESCRIBE products) WHERE attribute <> 'row_no')
LEFT JOIN cells USING (attribute) GROUP BY attribute
