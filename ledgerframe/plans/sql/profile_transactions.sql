SELECT 'txn_id' AS column_name, count(*) AS row_count, count(*) - count(txn_id) AS null_count, count(DISTINCT txn_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'account_id' AS column_name, count(*) AS row_count, count(*) - count(account_id) AS null_count, count(DISTINCT account_id) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'category' AS column_name, count(*) AS row_count, count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'merchant' AS column_name, count(*) AS row_count, count(*) - count(merchant) AS null_count, count(DISTINCT merchant) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count, count(DISTINCT amount) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'txn_date' AS column_name, count(*) AS row_count, count(*) - count(txn_date) AS null_count, count(DISTINCT txn_date) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM raw_transactions
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS row_count, count(*) - count(source_file) AS null_count, count(DISTINCT source_file) AS distinct_count FROM raw_transactions
