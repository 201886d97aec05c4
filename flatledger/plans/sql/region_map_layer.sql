WITH filled AS (
  SELECT n.name, coalesce(u.units_sold, 0) AS units_sold
  FROM (SELECT DISTINCT name FROM towns) n LEFT JOIN units u ON u.town = n.name
),
features AS (
  SELECT CASE WHEN regexp_matches(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>')
              THEN regexp_extract(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>', 1)
              ELSE description END AS name,
         feature_name, geometry_type, coordinates
  FROM boundary_features
)
SELECT f.name, f.units_sold, (SELECT max(units_sold) FROM filled) AS scale_max,
       g.feature_name, g.geometry_type, g.coordinates
FROM filled f LEFT JOIN features g ON g.name = f.name
