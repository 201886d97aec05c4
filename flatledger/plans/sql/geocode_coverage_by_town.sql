SELECT town, count(*) AS addresses, count(*) FILTER (WHERE usable) AS geocoded,
       count(*) FILTER (WHERE usable) / count(*) AS share
FROM (
  SELECT DISTINCT town, block || ' ' || street_name AS address,
         (block || ' ' || street_name || ', SINGAPORE') IN (SELECT query FROM answers) AS usable
  FROM facts WHERE block IS NOT NULL AND street_name IS NOT NULL)
GROUP BY town
