SELECT page_offset, fetched_at, _id AS record_id, month, town, flat_type, block, street_name, storey_range,
       floor_area_sqm, flat_model, lease_commence_date, remaining_lease, resale_price
FROM good_records
