-- Shared CTE: the latest usable stored geocoder answer per query.
answers AS (
  SELECT query, arg_max(lat, fetched_at) AS lat, arg_max(lon, fetched_at) AS lon
  FROM (
    SELECT query, fetched_at,
           TRY_CAST(json_extract(response, '$.features[0].geometry.coordinates[1]') AS DOUBLE) AS lat,
           TRY_CAST(json_extract(response, '$.features[0].geometry.coordinates[0]') AS DOUBLE) AS lon
    FROM geocode_responses
    WHERE http_status = 200 AND coalesce(json_valid(response), false)
      AND json_type(response, '$.features') = 'ARRAY'
      AND json_array_length(response, '$.features') >= 1)
  GROUP BY query
),
addresses AS (
  SELECT DISTINCT block || ' ' || street_name AS address FROM facts
  WHERE block IS NOT NULL AND street_name IS NOT NULL
),
split AS (
  SELECT address,
         nullif(regexp_extract(address, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', 1), '') AS block,
         nullif(regexp_extract(address, '(?s)^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+(.*)$', 1), '') AS street_name,
         address || ', SINGAPORE' AS query
  FROM addresses
)
