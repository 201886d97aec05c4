SELECT latest_id, latest_id - latest_id % 100 AS start_offset FROM mark
