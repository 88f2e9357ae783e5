WITH fact AS (
    SELECT t.txn_id, t.account_id, t.category, t.merchant, t.amount, t.txn_date, t.loaded_at, a.account_type
    FROM raw_transactions t
    JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
      AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT account_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend, max(loaded_at) AS last_loaded_at
FROM fact GROUP BY 1 ORDER BY 1
