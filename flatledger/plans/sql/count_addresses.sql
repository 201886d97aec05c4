SELECT count(DISTINCT block || ' ' || street_name) AS n_addresses FROM facts
