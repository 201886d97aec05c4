SELECT DISTINCT flat_type FROM facts
