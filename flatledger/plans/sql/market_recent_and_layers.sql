WITH figures AS (
  SELECT d.town, d.units_sold, d.previous_units, d.units_sold_delta,
         CASE WHEN d.units_sold > 0 THEN row_number() OVER (PARTITION BY d.units_sold > 0 ORDER BY d.units_sold DESC, d.town) END AS sales_rank,
         d.rank AS delta_rank, d.rank = 1 AS is_biggest_gain, d.rank = (SELECT count(*) FROM delta_ranked) AS is_biggest_loss
  FROM delta_ranked d
),
features AS (
  SELECT CASE WHEN regexp_matches(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>')
              THEN regexp_extract(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>', 1)
              ELSE description END AS name,
         feature_name, geometry_type, coordinates
  FROM boundary_features
),
listed AS (
  SELECT DISTINCT 'towns_map' AS section, name FROM towns
  UNION ALL
  SELECT DISTINCT 'areas_map' AS section, name FROM planning_areas
),
filled AS (SELECT l.*, coalesce(u.units_sold, 0) AS units_sold FROM listed l LEFT JOIN units u ON u.town = l.name),
scaled AS (SELECT *, max(units_sold) OVER (PARTITION BY section) AS scale_max FROM filled),
recent AS (
  SELECT * REPLACE (strftime(month, '%B %Y') AS month),
         row_number() OVER (ORDER BY transaction_id DESC, cur.month, town, flat_type, storey_range) AS rank
  FROM cur
),
every_part AS (
  SELECT 'figures' AS section, * FROM figures
  UNION ALL BY NAME SELECT 'recent' AS section, * FROM recent WHERE rank <= 100
  UNION ALL BY NAME SELECT s.*, f.* EXCLUDE (name) FROM scaled s LEFT JOIN features f USING (name)
)
SELECT section, town, units_sold, previous_units, units_sold_delta, sales_rank, delta_rank, is_biggest_gain, is_biggest_loss,
       rank, transaction_id, month, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, name, scale_max, feature_name, geometry_type, coordinates
FROM every_part
