WITH fact AS (
    SELECT t.txn_id, t.account_id, t.category, t.merchant, t.amount, t.txn_date, a.account_type
    FROM raw_transactions t
    JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
      AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
), dim_merchant AS (
    SELECT CAST(row_number() OVER (ORDER BY merchant, category) AS BIGINT) AS merchant_id,
           merchant AS merchant_name, category
    FROM (SELECT DISTINCT merchant, category FROM raw_transactions
          WHERE merchant IS NOT NULL AND category IS NOT NULL)
)
, lowest AS (SELECT DISTINCT txn_id FROM fact ORDER BY txn_id LIMIT 5)
SELECT f.txn_id, f.amount, a.account_name, a.account_type, m.merchant_name, m.category, f.txn_date AS full_date,
       monthname(f.txn_date) AS month_name, 'Q' || CAST(quarter(f.txn_date) AS VARCHAR) AS quarter,
       isodow(f.txn_date) >= 6 AS is_weekend
FROM fact f
JOIN raw_accounts a ON f.account_id = a.account_id
JOIN dim_merchant m ON f.merchant = m.merchant_name AND f.category = m.category
WHERE f.txn_id IN (SELECT txn_id FROM lowest)
ORDER BY f.txn_id
