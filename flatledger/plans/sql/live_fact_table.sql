WITH records AS (
  SELECT _id AS transaction_id, CAST(month || '-01' AS DATE) AS month, town, flat_type, block, street_name, storey_range,
         CAST(trim(floor_area_sqm) AS DECIMAL(10,2)) AS floor_area_sqm, flat_model,
         CAST(trim(lease_commence_date) AS INTEGER) AS lease_commence_date, remaining_lease,
         CAST(trim(resale_price) AS DOUBLE) AS resale_price, 'upsert' AS action, timezone('UTC', fetched_at) AS changed_at,
         1 AS origin, page_offset AS tie
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_offset DESC) AS rn FROM taken)
  WHERE rn = 1
),
requests AS (
  SELECT transaction_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, remaining_lease, resale_price, action, timezone('UTC', requested_at) AS changed_at, 2 AS origin,
         request_id AS tie
  FROM valid_reqs
),
every_change AS (
  SELECT *, NULL AS action, NULL AS changed_at, 0 AS origin, NULL AS tie FROM facts
  UNION ALL SELECT * FROM records
  UNION ALL SELECT * FROM requests
)
SELECT transaction_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price
FROM (SELECT *, row_number() OVER (PARTITION BY month, town, flat_type, storey_range, transaction_id
                                   ORDER BY changed_at DESC NULLS LAST, origin DESC, tie DESC) AS rn FROM every_change)
WHERE rn = 1 AND action IS DISTINCT FROM 'delete'
