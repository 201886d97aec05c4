SELECT r.request_id, r.transaction_id FROM valid_reqs r
WHERE r.action = 'delete' AND NOT EXISTS (
  SELECT 1 FROM facts f WHERE r.month = f.month AND r.town = f.town AND r.flat_type = f.flat_type
    AND r.storey_range = f.storey_range AND r.transaction_id = f.transaction_id)
