SELECT town, units_sold, previous_units, units_sold_delta, rank FROM delta_ranked
