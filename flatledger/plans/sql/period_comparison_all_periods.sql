WITH labels AS (
  SELECT l.period, CAST(p.as_of - to_months(n) AS DATE) AS cutoff, CAST(p.as_of - to_months(2 * n) AS DATE) AS lower
  FROM (VALUES ('Past 1 Month', 1), ('Past 3 Months', 3), ('Past 1 Year', 12), ('Past 3 Years', 36)) AS l(period, n), params p
),
counts AS (
  SELECT l.period, f.town,
         count(*) FILTER (WHERE f.month > l.cutoff) AS units_sold,
         count(*) FILTER (WHERE f.month <= l.cutoff) AS previous_units
  FROM facts f JOIN labels l ON f.month > l.lower
  WHERE f.flat_type IN (SELECT flat_type FROM chosen_types)
  GROUP BY l.period, f.town
)
SELECT period, town, units_sold, previous_units, units_sold - previous_units AS units_sold_delta,
       row_number() OVER (PARTITION BY period ORDER BY units_sold - previous_units DESC, town ASC) AS rank
FROM counts
