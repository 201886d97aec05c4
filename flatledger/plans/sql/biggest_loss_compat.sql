SELECT town, units_sold, units_sold_delta FROM compat_ranked, params
WHERE rank = (SELECT max(rank) FROM compat_ranked) AND period <> 'From 2017'
