SELECT attribute, label, count(*) AS n_products, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (@product_labels) GROUP BY attribute, label
