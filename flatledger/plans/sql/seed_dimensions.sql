SELECT DISTINCT 'towns' AS dimension, name FROM towns
UNION ALL
SELECT DISTINCT 'planning_areas' AS dimension, name FROM planning_areas
