SELECT min(month) AS earliest_month FROM cur
