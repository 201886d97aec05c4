SELECT f.page_offset, f.fetched_at, f.http_status,
       EXISTS (SELECT 1 FROM fetches g WHERE g.good AND g.page_offset = f.page_offset AND g.fetched_at > f.fetched_at) AS recovered
FROM (SELECT DISTINCT page_offset, fetched_at, http_status FROM fetches WHERE NOT good) f
