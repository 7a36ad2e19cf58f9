WITH cells AS (@product_labels), combinations AS (
    SELECT a.attribute AS given_attribute, b.attribute AS other_attribute, a.label AS given, b.label, count(*) AS n
    FROM cells AS a JOIN cells AS b USING (row_no) WHERE a.attribute <> b.attribute GROUP BY ALL
)
SELECT given_attribute, other_attribute, sum(kinds)::BIGINT AS n_combinations, sum(commonest) / sum(total) AS agreement
FROM (SELECT given_attribute, other_attribute, given, count(*) AS kinds, max(n) AS commonest, sum(n) AS total
      FROM combinations GROUP BY ALL)
GROUP BY ALL
