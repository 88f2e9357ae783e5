WITH fact AS (
    SELECT t.txn_id, t.account_id, t.category, t.merchant, t.amount, t.txn_date, a.account_type
    FROM raw_transactions t
    JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
      AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT account_type, 'Q' || CAST(quarter(txn_date) AS VARCHAR) AS quarter,
       CAST(round(sum(amount), 0) AS DECIMAL(27,0)) AS total_spend
FROM fact WHERE year(txn_date) = 2024
GROUP BY 1, 2 ORDER BY 2, 3 DESC NULLS LAST, 1
