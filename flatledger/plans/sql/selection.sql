-- Shared CTEs: the selection's bounds, its current rows and previous rows.
-- Needs the `params` and `chosen_types` CTEs and the fact table.
bounds AS (
  SELECT as_of, n_months,
         CAST(as_of - to_months(n_months) AS DATE) AS cutoff,
         CAST(as_of - to_months(2 * n_months) AS DATE) AS prev_lower
  FROM params
),
cur AS (
  SELECT f.* FROM facts f, bounds b
  WHERE f.month > b.cutoff AND f.flat_type IN (SELECT flat_type FROM chosen_types)
),
prev AS (
  SELECT f.* FROM facts f, bounds b
  WHERE f.month > b.prev_lower AND f.month <= b.cutoff
    AND f.flat_type IN (SELECT flat_type FROM chosen_types)
),
prev_compat AS (
  SELECT f.* FROM facts f, bounds b
  WHERE f.month > CAST((SELECT min(month) FROM cur) - to_months(b.n_months) AS DATE)
    AND f.month <= b.cutoff
),
units AS (SELECT town, count(*) AS units_sold FROM cur GROUP BY town),
prev_units AS (SELECT town, count(*) AS units_sold FROM prev GROUP BY town),
delta AS (
  SELECT coalesce(u.town, p.town) AS town,
         coalesce(u.units_sold, 0) AS units_sold,
         coalesce(p.units_sold, 0) AS previous_units,
         coalesce(u.units_sold, 0) - coalesce(p.units_sold, 0) AS units_sold_delta
  FROM units u FULL OUTER JOIN prev_units p ON u.town = p.town
),
delta_ranked AS (
  SELECT *, row_number() OVER (ORDER BY units_sold_delta DESC, town ASC) AS rank FROM delta
),
compat_pairs AS (
  SELECT c.town, c.units_sold, coalesce(p.units_sold, 0) AS previous_units,
         c.units_sold - coalesce(p.units_sold, 0) AS units_sold_delta
  FROM (SELECT *, row_number() OVER (ORDER BY town) AS pos FROM units) c
  LEFT JOIN (SELECT town, count(*) AS units_sold, row_number() OVER (ORDER BY town) AS pos
             FROM prev_compat GROUP BY town) p ON c.pos = p.pos
),
compat_ranked AS (
  SELECT *, row_number() OVER (ORDER BY units_sold_delta DESC, town ASC) AS rank FROM compat_pairs
)
