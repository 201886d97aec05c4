SELECT * FROM facts WHERE flat_type IN (SELECT flat_type FROM chosen_types)
