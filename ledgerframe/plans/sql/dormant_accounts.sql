SELECT DISTINCT account_id FROM raw_accounts a
WHERE NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.account_id = a.account_id) ORDER BY 1
