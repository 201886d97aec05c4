WITH trends AS (
  SELECT month, town, flat_type, count(*) AS units_sold, median(resale_price) AS median_price,
         median(resale_price / CAST(floor_area_sqm AS DOUBLE)) FILTER (floor_area_sqm > 0) AS median_price_sqm
  FROM facts GROUP BY month, town, flat_type
)
SELECT t.*, t.median_price / nullif(e.median_price, 0) - 1 AS yearly_change
FROM trends t LEFT JOIN trends e
  ON e.town = t.town AND e.flat_type = t.flat_type AND e.month = CAST(t.month - INTERVAL 12 MONTH AS DATE)
