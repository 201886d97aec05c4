WITH labels AS (
  SELECT l.period, CAST(p.as_of - to_months(n) AS DATE) AS cutoff
  FROM (VALUES ('Past 1 Month', 1), ('Past 3 Months', 3), ('Past 1 Year', 12),
               ('Past 3 Years', 36), ('From 2017', 1188)) AS l(period, n), params p
)
SELECT l.period, f.flat_type, f.town, count(*) AS units_sold
FROM facts f JOIN labels l ON f.month > l.cutoff
GROUP BY l.period, f.flat_type, f.town
