SELECT * FROM prev_compat
