SELECT n.name, coalesce(u.units_sold, 0) AS units_sold
FROM (SELECT DISTINCT name FROM planning_areas) n LEFT JOIN units u ON u.town = n.name
