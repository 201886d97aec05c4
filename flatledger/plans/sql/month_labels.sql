SELECT DISTINCT month, strftime(month, '%B %Y') AS label FROM facts
