SELECT txn_id, account_id, category, merchant, amount, txn_date, loaded_at, source_file FROM raw_transactions
