SELECT t.town, t.units_sold,
       t.town IN (SELECT name FROM towns) AS in_towns,
       t.town IN (SELECT name FROM planning_areas) AS in_planning_areas
FROM (SELECT town, count(*) AS units_sold FROM facts GROUP BY town) t
