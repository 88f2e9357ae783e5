WITH purchases AS (
    SELECT DISTINCT txn_id, account_id, merchant, category, txn_date, amount FROM raw_transactions
    WHERE amount > 0 AND account_id IS NOT NULL AND category IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, category ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY account_id, category) AS n
    FROM purchases
), typical AS (
    SELECT account_id, category, CAST(sum(amount) * 0.5 * (3 - count(*)) AS DECIMAL(19, 3)) AS typical_amount
    FROM placed WHERE n >= 10 AND place IN ((n + 1) // 2, n // 2 + 1)
    GROUP BY account_id, category
)
SELECT p.txn_id, p.account_id, p.merchant, p.category, p.txn_date, p.amount, t.typical_amount
FROM purchases p JOIN typical t USING (account_id, category)
WHERE p.amount > 10 * t.typical_amount
