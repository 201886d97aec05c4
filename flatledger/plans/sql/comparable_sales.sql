WITH usable AS (
  SELECT f.*, a.lat, a.lon, f.resale_price / CAST(f.floor_area_sqm AS DOUBLE) AS price_sqm
  FROM facts f JOIN answers a ON a.query = f.block || ' ' || f.street_name || ', SINGAPORE'
  WHERE f.resale_price > 0 AND f.floor_area_sqm > 0 AND a.lat IS NOT NULL AND a.lon IS NOT NULL
),
pairs AS (
  SELECT s.month, s.town, s.flat_type, s.storey_range, s.transaction_id, c.month AS comparable_month, c.town AS comparable_town,
         c.storey_range AS comparable_storey_range, c.transaction_id AS comparable_id, c.price_sqm,
         2 * 6371000 * asin(sqrt(least(1.0, pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - s.lon) / 2), 2)))) AS distance_m
  FROM usable s JOIN usable c
    ON c.flat_type = s.flat_type AND c.month < s.month AND c.month >= CAST(s.month - INTERVAL 12 MONTH AS DATE)
  WHERE s.month >= DATE '2024-01-01'
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY month, town, flat_type, storey_range, transaction_id
    ORDER BY distance_m, comparable_month DESC, comparable_id DESC, comparable_town, comparable_storey_range) AS rank
  FROM pairs WHERE distance_m <= 1000
)
SELECT month, town, flat_type, storey_range, transaction_id, rank, comparable_month, comparable_town, comparable_storey_range,
       comparable_id, distance_m, price_sqm
FROM ranked WHERE rank <= 5
