SELECT source_file, count(*) AS rows, count(DISTINCT txn_id) AS distinct_txns,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       min(txn_date) AS min_txn_date, max(txn_date) AS max_txn_date, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM raw_transactions GROUP BY source_file ORDER BY source_file
