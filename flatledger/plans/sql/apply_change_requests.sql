SELECT f.* FROM facts f ANTI JOIN last_requests r USING (month, town, flat_type, storey_range, transaction_id)
UNION ALL
SELECT transaction_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price
FROM last_requests WHERE action = 'upsert'
