SELECT f.* FROM facts f, bounds b WHERE f.month > b.cutoff
