SELECT month, town, count(*) AS units_sold FROM facts GROUP BY month, town
