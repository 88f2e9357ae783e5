WITH fact AS (
    SELECT t.txn_id, t.account_id, t.category, t.merchant, t.amount, t.txn_date, a.account_type
    FROM raw_transactions t
    JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
      AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT (SELECT count(*) FROM fact) AS fct_count, (SELECT count(*) FROM raw_transactions) AS raw_count,
       (SELECT count(*) FROM fact) = (SELECT count(*) FROM raw_transactions) AS counts_match
