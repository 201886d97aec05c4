SELECT town, units_sold, units_sold_delta FROM delta_ranked, params
WHERE rank = 1 AND period <> 'From 2017'
