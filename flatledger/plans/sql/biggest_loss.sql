SELECT town, units_sold, units_sold_delta FROM delta_ranked, params
WHERE rank = (SELECT max(rank) FROM delta_ranked) AND period <> 'From 2017'
