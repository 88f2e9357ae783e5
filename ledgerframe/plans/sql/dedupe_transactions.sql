SELECT txn_id, account_id, category, merchant, amount, txn_date, loaded_at, source_file
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at, source_file, account_id NULLS FIRST,
    category NULLS FIRST, merchant NULLS FIRST, amount NULLS FIRST, txn_date NULLS FIRST) = 1
