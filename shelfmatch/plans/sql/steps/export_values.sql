-- The entries of each item's last valid export line.
SELECT item_id, feature, x FROM (@line_values) QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
