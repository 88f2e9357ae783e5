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
SELECT f.txn_id, f.account_id, m.merchant_id,
       CAST(year(f.txn_date) * 10000 + month(f.txn_date) * 100 + day(f.txn_date) AS INTEGER) AS date_id, f.amount
FROM fact f JOIN dim_merchant m ON f.merchant = m.merchant_name AND f.category = m.category
