SELECT transaction_id, month, block, street_name, storey_range, flat_type FROM facts
