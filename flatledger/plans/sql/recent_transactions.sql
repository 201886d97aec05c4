SELECT rank, transaction_id, strftime(month, '%B %Y') AS month, town, flat_type, block, street_name,
       storey_range, floor_area_sqm, flat_model, lease_commence_date, remaining_lease, resale_price
FROM (SELECT *, row_number() OVER (ORDER BY transaction_id DESC, month, town, flat_type, storey_range) AS rank FROM cur)
WHERE rank <= 100
