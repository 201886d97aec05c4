WITH counts AS (
  SELECT r.town, count(*) FILTER (r.month > b.cutoff) AS units_sold, count(*) FILTER (r.month <= b.cutoff) AS previous_units
  FROM refreshed r, bounds b WHERE r.month > b.prev_lower GROUP BY r.town
),
ranked AS (
  SELECT *, units_sold - previous_units AS units_sold_delta,
         row_number() OVER (ORDER BY units_sold - previous_units DESC, town) AS delta_rank
  FROM counts
)
SELECT town, units_sold, previous_units, units_sold_delta,
       CASE WHEN units_sold > 0 THEN row_number() OVER (PARTITION BY units_sold > 0 ORDER BY units_sold DESC, town) END AS sales_rank,
       delta_rank, delta_rank = 1 AS is_biggest_gain, delta_rank = (SELECT count(*) FROM ranked) AS is_biggest_loss
FROM ranked
