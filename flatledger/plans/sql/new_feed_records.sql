SELECT * FROM feed WHERE transaction_id > (SELECT latest_id FROM mark)
