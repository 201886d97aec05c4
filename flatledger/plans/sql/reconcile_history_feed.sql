WITH h AS (SELECT transaction_id, count(*) AS n FROM facts GROUP BY transaction_id),
     f AS (SELECT transaction_id, count(*) AS n FROM feed GROUP BY transaction_id),
     same AS (
       SELECT a.transaction_id FROM facts a JOIN feed b ON a.transaction_id = b.transaction_id
       WHERE a.month IS NOT DISTINCT FROM b.month AND a.town IS NOT DISTINCT FROM b.town
         AND a.flat_type IS NOT DISTINCT FROM b.flat_type AND a.block IS NOT DISTINCT FROM b.block
         AND a.street_name IS NOT DISTINCT FROM b.street_name AND a.storey_range IS NOT DISTINCT FROM b.storey_range
         AND a.floor_area_sqm IS NOT DISTINCT FROM b.floor_area_sqm AND a.flat_model IS NOT DISTINCT FROM b.flat_model
         AND a.lease_commence_date IS NOT DISTINCT FROM b.lease_commence_date
         AND a.remaining_lease IS NOT DISTINCT FROM b.remaining_lease
         AND a.resale_price IS NOT DISTINCT FROM b.resale_price)
SELECT coalesce(h.transaction_id, f.transaction_id) AS transaction_id,
       coalesce(h.n, 0) AS history_rows, coalesce(f.n, 0) AS feed_rows,
       CASE WHEN f.n IS NULL THEN 'history_only'
            WHEN h.n IS NULL THEN 'feed_only'
            WHEN h.n = 1 AND f.n = 1 AND h.transaction_id IN (SELECT transaction_id FROM same) THEN 'same'
            ELSE 'different' END AS status
FROM h FULL OUTER JOIN f ON h.transaction_id = f.transaction_id
