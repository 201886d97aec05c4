SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, strftime(month, '%Y-%m-%d') AS month,
       town, flat_type, block, street_name, storey_range,
       CAST(floor_area_sqm AS VARCHAR) AS floor_area_sqm, flat_model,
       CAST(lease_commence_date AS VARCHAR) AS lease_commence_date, remaining_lease,
       CAST(resale_price AS VARCHAR) AS resale_price
FROM facts
