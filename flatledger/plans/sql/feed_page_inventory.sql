SELECT d.page_offset, count(*) AS fetches, count(*) FILTER (WHERE d.good) AS good_fetches,
       any_value(s.fetched_at) AS last_good_fetch, any_value(s.n_records) AS records,
       coalesce(any_value(s.n_records) = 0, false) AS is_end
FROM (SELECT DISTINCT page_offset, fetched_at, good FROM fetches) d
LEFT JOIN page_state s ON s.page_offset = d.page_offset
GROUP BY d.page_offset
