SELECT s.address, s.block, s.street_name, a.lat, a.lon FROM split s LEFT JOIN answers a USING (query)
