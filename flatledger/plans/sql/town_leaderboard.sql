SELECT town, units_sold, row_number() OVER (ORDER BY units_sold DESC, town ASC) AS rank FROM units
