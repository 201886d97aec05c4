-- Shared CTEs: the fact table after newer feed records, then valid change requests.
taken AS (
  SELECT r.* FROM good_records r, mark m
  WHERE r.page_offset >= m.latest_id - m.latest_id % 100 AND r._id > m.latest_id
),
newest AS (
  SELECT _id AS transaction_id, CAST(month || '-01' AS DATE) AS month, town, flat_type, block, street_name, storey_range,
         CAST(trim(floor_area_sqm) AS DECIMAL(10,2)) AS floor_area_sqm, flat_model,
         CAST(trim(lease_commence_date) AS INTEGER) AS lease_commence_date, remaining_lease,
         CAST(trim(resale_price) AS DOUBLE) AS resale_price
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_offset DESC) AS rn FROM taken)
  WHERE rn = 1
),
ingested AS (
  SELECT f.* FROM facts f
  WHERE NOT EXISTS (SELECT 1 FROM newest r WHERE r.month = f.month AND r.town = f.town AND r.flat_type = f.flat_type
                    AND r.storey_range = f.storey_range AND r.transaction_id = f.transaction_id)
  UNION ALL
  SELECT * FROM newest
),
last_requests AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, town, flat_type, storey_range, transaction_id
                                              ORDER BY requested_at DESC, request_id DESC) AS rn FROM valid_reqs)
  WHERE rn = 1
),
refreshed AS (
  SELECT f.* FROM ingested f ANTI JOIN last_requests r USING (month, town, flat_type, storey_range, transaction_id)
  UNION ALL
  SELECT transaction_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, remaining_lease, resale_price
  FROM last_requests WHERE action = 'upsert'
)
