SELECT * FROM prev_units
