WITH pages_from AS (SELECT * FROM page_state WHERE page_offset >= 0),
stop AS (SELECT min(page_offset) AS end_offset FROM pages_from WHERE n_records = 0)
SELECT r.page_offset, r._id AS record_id, r.fetched_at
FROM latest_records r JOIN pages_from p USING (page_offset, fetched_at), stop
WHERE stop.end_offset IS NULL OR r.page_offset < stop.end_offset
