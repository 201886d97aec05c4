SELECT d.town, d.units_sold, d.previous_units, d.units_sold_delta,
       CASE WHEN d.units_sold > 0 THEN row_number() OVER (PARTITION BY d.units_sold > 0 ORDER BY d.units_sold DESC, d.town ASC) END AS sales_rank,
       d.rank AS delta_rank,
       p.period <> 'From 2017' AND d.rank = 1 AS is_biggest_gain,
       p.period <> 'From 2017' AND d.rank = (SELECT count(*) FROM delta_ranked) AS is_biggest_loss
FROM delta_ranked d, params p
