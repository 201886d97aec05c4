SELECT transaction_id, month, prior_max_month, CAST(date_diff('month', month, prior_max_month) AS INTEGER) AS months_late
FROM (SELECT transaction_id, month,
             max(month) OVER (ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_month
      FROM feed)
WHERE month < prior_max_month
