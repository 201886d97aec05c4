SELECT address, block, street_name FROM split
