SELECT account_id, account_name, account_type FROM raw_accounts
