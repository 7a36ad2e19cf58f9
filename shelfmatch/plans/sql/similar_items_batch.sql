WITH vals AS (@centered_stored), queries AS (@requested_items)
SELECT request_id, lists.* FROM similar_requests AS asked JOIN (@ten_nearest) AS lists ON asked.item_id = query_id
