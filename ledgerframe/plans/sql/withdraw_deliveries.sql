WITH fact AS (
    SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, t.category, t.amount,
           starts_with(t.source_file, 'bank_export/2024/11/') AS withdrawn
    FROM raw_transactions t JOIN raw_accounts a ON a.account_id = t.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT month, category,
       count(*) FILTER (withdrawn) AS removed_count, coalesce(sum(amount) FILTER (withdrawn), 0) AS removed_spend,
       count(*) FILTER (NOT withdrawn) AS remaining_count, coalesce(sum(amount) FILTER (NOT withdrawn), 0) AS remaining_spend
FROM fact GROUP BY month, category HAVING count(*) FILTER (withdrawn) > 0
