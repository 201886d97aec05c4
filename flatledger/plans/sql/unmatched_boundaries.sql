WITH features AS (
  SELECT feature_name,
         CASE WHEN regexp_matches(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>')
              THEN regexp_extract(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>', 1)
              ELSE description END AS area_name
  FROM boundary_features
),
areas AS (SELECT DISTINCT name FROM planning_areas)
SELECT 'feature_without_area' AS kind, area_name AS name, feature_name
FROM features WHERE area_name NOT IN (SELECT name FROM areas)
UNION ALL
SELECT 'area_without_feature' AS kind, name, CAST(NULL AS VARCHAR) AS feature_name
FROM areas WHERE name NOT IN (SELECT area_name FROM features)
