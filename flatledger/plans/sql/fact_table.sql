-- Shared CTEs: export lines with their quarantine reason, typed valid lines,
-- the winning line per sale key and the fact table itself.
lines AS (
  SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at),
    CASE
      WHEN transaction_id IS NULL OR town IS NULL OR flat_type IS NULL OR storey_range IS NULL THEN 'missing_key'
      WHEN NOT coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])(-[0-9]{2})?')
                        AND (length(month) = 7 OR try_strptime(month, '%Y-%m-%d') IS NOT NULL), false) THEN 'bad_month'
      WHEN NOT (floor_area_sqm IS NULL OR regexp_full_match(floor_area_sqm, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'bad_floor_area'
      WHEN NOT (lease_commence_date IS NULL OR regexp_full_match(lease_commence_date, ' *[+-]?[0-9]+ *')) THEN 'bad_lease'
      WHEN NOT (resale_price IS NULL OR regexp_full_match(resale_price, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'bad_price'
    END AS reason
  FROM resale_history
),
typed AS (
  SELECT transaction_id,
         CAST(substr(month, 1, 7) || '-01' AS DATE) AS month,
         town, flat_type, block, street_name, storey_range,
         TRY_CAST(trim(floor_area_sqm) AS DECIMAL(10,2)) AS floor_area_sqm,
         flat_model,
         TRY_CAST(trim(lease_commence_date) AS INTEGER) AS lease_commence_date,
         remaining_lease,
         TRY_CAST(trim(resale_price) AS DOUBLE) AS resale_price,
         source_file, line_no, exported_at
  FROM lines WHERE reason IS NULL
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY month, town, flat_type, storey_range, transaction_id
      ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS win_rn
    FROM typed)
  WHERE win_rn = 1
),
facts AS (
  SELECT transaction_id, month, town, flat_type, block, street_name, storey_range,
         floor_area_sqm, flat_model, lease_commence_date, remaining_lease, resale_price
  FROM winners
)
