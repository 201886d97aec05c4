SELECT f.* FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM valid_reqs r WHERE r.action = 'delete' AND r.month = f.month AND r.town = f.town
                  AND r.flat_type = f.flat_type AND r.storey_range = f.storey_range AND r.transaction_id = f.transaction_id)
