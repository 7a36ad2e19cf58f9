-- The entries of every valid export line.
SELECT line_no, item_id, member.key AS feature, try_cast(member.value::VARCHAR AS DOUBLE) AS x
FROM (@judged_lines) AS line, json_each(line.object) AS member
WHERE reason IS NULL AND member.key <> 'ItemID'
