WITH fact AS (
    SELECT t.txn_id, t.account_id, t.category, t.merchant, t.amount, t.txn_date, a.account_type
    FROM raw_transactions t
    JOIN raw_accounts a ON t.account_id = a.account_id
    WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
      AND t.txn_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
, per AS (SELECT merchant AS merchant_name, sum(amount) AS s, count(*) AS c FROM fact GROUP BY merchant)
SELECT merchant_name, CAST(round(s, 0) AS DECIMAL(27,0)) AS total_spend, c AS txn_count,
       CAST(dense_rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM per
ORDER BY dense_rnk, merchant_name
