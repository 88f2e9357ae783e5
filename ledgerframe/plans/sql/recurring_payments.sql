WITH payments AS (
    SELECT DISTINCT txn_id, account_id, merchant, category, amount, txn_date FROM raw_transactions
    WHERE amount > 0 AND account_id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND txn_date IS NOT NULL
), months AS (
    SELECT account_id, merchant, category, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS payments, sum(amount) AS spend
    FROM payments GROUP BY ALL
), starts AS (
    SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS is_start
    FROM months WINDOW w AS (PARTITION BY account_id, merchant, category ORDER BY month)
), runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY account_id, merchant, category ORDER BY month) AS run FROM starts
)
SELECT account_id, merchant, category, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INT) AS months,
       CAST(sum(payments) AS BIGINT) AS payments, CAST(sum(spend) AS DECIMAL(28,2)) AS total_spend
FROM runs GROUP BY account_id, merchant, category, run HAVING count(*) >= 3
