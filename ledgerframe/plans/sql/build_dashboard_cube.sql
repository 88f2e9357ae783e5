WITH fact AS (
    SELECT t.*, a.account_type FROM raw_transactions t JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
), dated AS (
    SELECT *, 'month' AS period_level, CAST(date_trunc('month', txn_date) AS DATE) AS period_start FROM fact
    UNION ALL SELECT *, 'quarter', CAST(date_trunc('quarter', txn_date) AS DATE) FROM fact
    UNION ALL SELECT *, 'year', CAST(date_trunc('year', txn_date) AS DATE) FROM fact
    UNION ALL SELECT *, 'all', NULL FROM fact
)
SELECT period_level, period_start, grouping(category) = 1 AS all_categories, category, grouping(account_type) = 1 AS all_account_types,
       account_type, count(*) AS txn_count, count(DISTINCT account_id) AS active_accounts, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend
FROM dated
GROUP BY GROUPING SETS ((period_level, period_start, category, account_type), (period_level, period_start, category),
                        (period_level, period_start, account_type), (period_level, period_start))
