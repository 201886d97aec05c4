SELECT DISTINCT ON (source_file, line_no)
       transaction_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm,
       flat_model, lease_commence_date, remaining_lease, resale_price, source_file, line_no, exported_at
FROM typed
