WITH versions AS (
  SELECT month, town, flat_type, storey_range, transaction_id, count(*) AS versions
  FROM (SELECT DISTINCT transaction_id, month, town, flat_type, block, street_name, storey_range,
               floor_area_sqm, flat_model, lease_commence_date, remaining_lease, resale_price FROM typed)
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT v.month, v.town, v.flat_type, v.storey_range, v.transaction_id, v.versions,
       w.source_file AS winning_file, w.line_no AS winning_line
FROM versions v JOIN winners w USING (month, town, flat_type, storey_range, transaction_id)
