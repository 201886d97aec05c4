SELECT DISTINCT block || ' ' || street_name AS address FROM facts WHERE block IS NOT NULL AND street_name IS NOT NULL
