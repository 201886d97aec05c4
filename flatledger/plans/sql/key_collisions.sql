SELECT transaction_id, count(*) AS key_count FROM facts GROUP BY transaction_id HAVING count(*) > 1
