WITH compared AS (
  SELECT coalesce(a.month, b.month) AS month, b.transaction_id IS NOT NULL AS was, a.transaction_id IS NOT NULL AS is_now,
         (b.block, b.street_name, b.floor_area_sqm, b.flat_model, b.lease_commence_date, b.remaining_lease, b.resale_price)
           IS DISTINCT FROM
         (a.block, a.street_name, a.floor_area_sqm, a.flat_model, a.lease_commence_date, a.remaining_lease, a.resale_price) AS differs
  FROM facts b FULL JOIN refreshed a USING (month, town, flat_type, storey_range, transaction_id)
)
SELECT month, count(*) FILTER (was) AS rows_before, count(*) FILTER (is_now) AS rows_after,
       count(*) FILTER (is_now AND NOT was) AS added, count(*) FILTER (was AND NOT is_now) AS removed,
       count(*) FILTER (was AND is_now AND differs) AS changed,
       count(*) FILTER (was <> is_now OR differs) > 0 AS rewritten
FROM compared GROUP BY month
