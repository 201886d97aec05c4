SELECT max(units_sold) AS max_units FROM units
