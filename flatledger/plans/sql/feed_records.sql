-- Shared CTEs over landed API pages: fetches with a good flag, the records of
-- good fetches, each page's latest good fetch and the typed feed records.
fetches AS (
  SELECT page_offset, timezone('UTC', fetched_at) AS fetched_at, http_status, body,
         http_status = 200 AND coalesce(json_valid(body), false)
           AND coalesce(json_type(body, '$.result.records') = 'ARRAY', false) AS good
  FROM feed_pages
),
good_records AS (
  SELECT page_offset, fetched_at, unnest(json_transform(json_extract(body, '$.result.records'),
    '[{"_id":"BIGINT","month":"VARCHAR","town":"VARCHAR","flat_type":"VARCHAR","block":"VARCHAR","street_name":"VARCHAR","storey_range":"VARCHAR","floor_area_sqm":"VARCHAR","flat_model":"VARCHAR","lease_commence_date":"VARCHAR","remaining_lease":"VARCHAR","resale_price":"VARCHAR"}]'),
    recursive := true)
  FROM (SELECT DISTINCT ON (page_offset, fetched_at) * FROM fetches WHERE good)
),
latest_good AS (
  SELECT page_offset, max(fetched_at) AS fetched_at FROM fetches WHERE good GROUP BY page_offset
),
page_state AS (
  SELECT l.page_offset, l.fetched_at,
         json_array_length(any_value(f.body), '$.result.records') AS n_records
  FROM latest_good l JOIN fetches f ON f.page_offset = l.page_offset AND f.fetched_at = l.fetched_at AND f.good
  GROUP BY l.page_offset, l.fetched_at
),
latest_records AS (
  SELECT r.* FROM good_records r JOIN latest_good l USING (page_offset, fetched_at)
),
feed AS (
  SELECT _id AS transaction_id,
         CAST(month || '-01' AS DATE) AS month,
         town, flat_type, block, street_name, storey_range,
         CAST(trim(floor_area_sqm) AS DECIMAL(10,2)) AS floor_area_sqm,
         flat_model,
         CAST(trim(lease_commence_date) AS INTEGER) AS lease_commence_date,
         remaining_lease,
         CAST(trim(resale_price) AS DOUBLE) AS resale_price
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_offset DESC) AS rn
        FROM latest_records)
  WHERE rn = 1
),
mark AS (
  SELECT coalesce(max(transaction_id), 0) AS latest_id FROM facts
)
