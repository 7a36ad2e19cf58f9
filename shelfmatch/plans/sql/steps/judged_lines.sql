-- Every export line with the reason to reject it, or null.
WITH objects AS (
    SELECT line_no,
        CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{')
            -- DuckDB would accept NaN, Infinity and trailing commas.
            AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN json_text END AS object
    FROM vector_lines
), facts AS (
    SELECT line_no, object, json_keys(object) AS keys,
        CASE WHEN regexp_full_match(object ->> 'ItemID', '-?[0-9]+') THEN try_cast(object ->> 'ItemID' AS BIGINT) END AS id,
        (SELECT bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(value::VARCHAR AS DOUBLE)), false))
         FROM json_each(object) WHERE key <> 'ItemID') AS all_numbers
    FROM objects
)
SELECT line_no, object, len(keys) - 1 AS n_features,
    CASE WHEN object IS NULL THEN 'malformed'
        WHEN list_unique(keys) < len(keys) THEN 'repeated_key'
        WHEN id IS NULL THEN 'bad_id'
        WHEN len(keys) = 1 THEN 'no_features'
        WHEN NOT all_numbers THEN 'bad_value' END AS reason,
    CASE WHEN reason IS DISTINCT FROM 'repeated_key' THEN id END AS item_id
FROM facts
