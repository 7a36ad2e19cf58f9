-- The stored vectors after the export has replaced or added its own.
WITH exported AS (@export_values)
SELECT * FROM exported UNION ALL SELECT * FROM (@stored_values) ANTI JOIN exported USING (item_id)
