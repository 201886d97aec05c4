SELECT query FROM split WHERE query NOT IN (SELECT query FROM answers)
