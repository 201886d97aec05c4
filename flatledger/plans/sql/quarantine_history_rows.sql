SELECT DISTINCT source_file, line_no, transaction_id, reason FROM lines WHERE reason IS NOT NULL
