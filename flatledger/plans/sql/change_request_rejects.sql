SELECT request_id, reason FROM reqs WHERE reason IS NOT NULL
