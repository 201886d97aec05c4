-- Shared CTEs: change requests with their reject reason, and valid ones typed.
reqs AS (
  SELECT *,
    CASE
      WHEN action IS NULL OR action NOT IN ('upsert', 'delete') THEN 'bad_action'
      WHEN transaction_id IS NULL OR month IS NULL OR town IS NULL OR flat_type IS NULL OR storey_range IS NULL THEN 'missing_key'
      WHEN NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
    END AS reason
  FROM change_requests
),
valid_reqs AS (
  SELECT request_id, requested_at, action, transaction_id, CAST(month || '-01' AS DATE) AS month,
         town, flat_type, block, street_name, storey_range,
         CAST(floor_area_sqm AS DECIMAL(10,2)) AS floor_area_sqm, flat_model,
         CAST(lease_commence_date AS INTEGER) AS lease_commence_date, remaining_lease,
         CAST(resale_price AS DOUBLE) AS resale_price
  FROM reqs WHERE reason IS NULL
)
