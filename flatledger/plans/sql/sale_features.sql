WITH prior AS (
  SELECT s.month, s.town, s.flat_type, count(*) AS prior_sales,
         median(e.resale_price / CAST(e.floor_area_sqm AS DOUBLE)) FILTER (e.floor_area_sqm > 0) AS prior_price_sqm
  FROM (SELECT DISTINCT month, town, flat_type FROM facts) s JOIN facts e
    ON e.town = s.town AND e.flat_type = s.flat_type
       AND e.month < s.month AND e.month >= CAST(s.month - INTERVAL 12 MONTH AS DATE)
  GROUP BY s.month, s.town, s.flat_type
)
SELECT f.month, f.town, f.flat_type, f.storey_range, f.transaction_id, f.floor_area_sqm, f.resale_price,
       CASE WHEN regexp_full_match(f.storey_range, '[0-9]{2} TO [0-9]{2}') THEN CAST(left(f.storey_range, 2) AS INTEGER) END AS storey_low,
       CASE WHEN regexp_full_match(f.storey_range, '[0-9]{2} TO [0-9]{2}') THEN CAST(right(f.storey_range, 2) AS INTEGER) END AS storey_high,
       CASE WHEN regexp_full_match(f.remaining_lease, '[0-9]{1,2} years?( [0-9]{1,2} months?)?')
            THEN 12 * CAST(regexp_extract(f.remaining_lease, '^[0-9]+') AS INTEGER)
                 + coalesce(TRY_CAST(regexp_extract(f.remaining_lease, ' ([0-9]+) months?', 1) AS INTEGER), 0) END AS lease_months,
       a.lat, a.lon, coalesce(p.prior_sales, 0) AS prior_sales, p.prior_price_sqm
FROM facts f LEFT JOIN prior p USING (month, town, flat_type)
LEFT JOIN answers a ON a.query = f.block || ' ' || f.street_name || ', SINGAPORE'
