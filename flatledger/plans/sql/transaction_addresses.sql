SELECT month, town, flat_type, storey_range, transaction_id, block || ' ' || street_name AS address FROM facts
