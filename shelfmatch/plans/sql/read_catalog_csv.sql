WITH split AS (
    SELECT record_no,
        CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){13}')
        THEN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) END AS quoted,
        [if(starts_with(q, '"'), replace(q[2:-2], '""', '"'), q) FOR q IN quoted] AS plain,
        [if(p IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                  '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, p) FOR p IN plain] AS f
    FROM catalog_csv
), judged AS (
    SELECT record_no, f,
        CASE WHEN regexp_full_match(f[10], ' *[+-]?[0-9]+ *') THEN try_cast(f[10] AS INT) END AS model_year,
        CASE WHEN regexp_full_match(f[11], '[ 0-9.eE+-]+') THEN try_cast(f[11] AS DOUBLE) END AS price,
        CASE WHEN f IS NULL THEN 'bad_shape'
            WHEN f[10] IS NOT NULL AND model_year IS NULL THEN 'bad_number'
            WHEN f[11] IS NOT NULL AND NOT coalesce(isfinite(price), false) THEN 'bad_number'
            WHEN list_count(f) < 13 THEN 'incomplete'
            ELSE 'complete' END AS status
    FROM split
), readable AS (
    SELECT record_no, f[1] AS product_name, f[2] AS brand, f[3] AS gender, f[4] AS age_group, f[5] AS category,
        f[6] AS article_type, f[7] AS colour, f[8] AS season, f[9] AS occasion, model_year, price,
        f[12] AS article_attributes, f[13] AS display_categories
    FROM judged WHERE status IN ('complete', 'incomplete')
)
SELECT * FROM (SELECT record_no, status FROM judged) LEFT JOIN readable USING (record_no)
