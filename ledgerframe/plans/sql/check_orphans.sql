WITH flags AS (
    SELECT t.*,
           (t.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = t.account_id))
               AS missing_account,
           (t.merchant IS NULL OR t.category IS NULL) AS missing_merchant,
           (t.txn_date IS NULL OR t.txn_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31') AS missing_date
    FROM raw_transactions t
)
SELECT CAST(count(*) FILTER (WHERE missing_account) AS BIGINT) AS orphan_accounts,
       CAST(count(*) FILTER (WHERE missing_merchant) AS BIGINT) AS orphan_merchants,
       CAST(count(*) FILTER (WHERE missing_date) AS BIGINT) AS orphan_dates
FROM flags
