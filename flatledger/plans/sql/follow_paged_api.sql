SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_id, * EXCLUDE (transaction_id) FROM feed
