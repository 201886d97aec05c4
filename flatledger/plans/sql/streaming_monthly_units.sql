SELECT month, town, count(DISTINCT transaction_id) AS units_sold FROM feed GROUP BY month, town
