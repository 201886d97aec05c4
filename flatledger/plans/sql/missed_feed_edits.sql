SELECT r.month, r.town, r.flat_type, r.storey_range, r.transaction_id,
       CASE WHEN h.transaction_id IS NULL THEN 'absent' ELSE 'changed' END AS change
FROM feed r
LEFT JOIN facts h ON h.month = r.month AND h.town = r.town AND h.flat_type = r.flat_type
     AND h.storey_range = r.storey_range AND h.transaction_id = r.transaction_id
WHERE r.transaction_id <= (SELECT latest_id FROM mark)
  AND (h.transaction_id IS NULL OR NOT (
       h.block IS NOT DISTINCT FROM r.block AND h.street_name IS NOT DISTINCT FROM r.street_name
       AND h.floor_area_sqm IS NOT DISTINCT FROM r.floor_area_sqm AND h.flat_model IS NOT DISTINCT FROM r.flat_model
       AND h.lease_commence_date IS NOT DISTINCT FROM r.lease_commence_date
       AND h.remaining_lease IS NOT DISTINCT FROM r.remaining_lease
       AND h.resale_price IS NOT DISTINCT FROM r.resale_price))
