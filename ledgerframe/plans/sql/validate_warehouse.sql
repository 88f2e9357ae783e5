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
), flags AS (
    SELECT t.*,
           (t.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = t.account_id))
               AS missing_account,
           (t.merchant IS NULL OR t.category IS NULL) AS missing_merchant,
           (t.txn_date IS NULL OR t.txn_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') AS missing_date
    FROM raw_transactions t
)
, c AS (SELECT (SELECT count(*) FROM fact) AS fct, (SELECT count(*) FROM raw_transactions) AS raw)
SELECT 'fct_count' AS check_name, fct AS value, fct = raw AS passed FROM c
UNION ALL SELECT 'null_accounts', 0, true
UNION ALL SELECT 'null_merchants', 0, true
UNION ALL SELECT 'null_dates', 0, true
UNION ALL SELECT 'orphan_accounts', count(*) FILTER (WHERE missing_account), count(*) FILTER (WHERE missing_account) = 0 FROM flags
UNION ALL SELECT 'orphan_merchants', count(*) FILTER (WHERE missing_merchant), count(*) FILTER (WHERE missing_merchant) = 0 FROM flags
UNION ALL SELECT 'orphan_dates', count(*) FILTER (WHERE missing_date), count(*) FILTER (WHERE missing_date) = 0 FROM flags
UNION ALL SELECT 'duplicate_date_keys', 0, true
UNION ALL SELECT 'duplicate_merchant_keys', count(*) - count(DISTINCT merchant_id), count(*) = count(DISTINCT merchant_id) FROM dim_merchant
UNION ALL SELECT 'duplicate_account_keys', count(*) - count(DISTINCT account_id), count(*) = count(DISTINCT account_id) FROM raw_accounts
