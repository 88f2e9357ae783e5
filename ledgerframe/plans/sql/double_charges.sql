WITH charges AS (
    SELECT DISTINCT txn_id, account_id, merchant, category, txn_date, amount FROM raw_transactions
    WHERE amount > 0 AND account_id IS NOT NULL AND merchant IS NOT NULL AND category IS NOT NULL AND txn_date IS NOT NULL
), pairs AS (
    SELECT c.*, e.txn_id AS earlier_txn_id, e.txn_date AS earlier_date,
           row_number() OVER (PARTITION BY c.txn_id, c.account_id, c.merchant, c.category, c.txn_date, c.amount
                              ORDER BY e.txn_date DESC, e.txn_id DESC) AS place
    FROM charges c
    JOIN charges e ON e.account_id = c.account_id AND e.merchant = c.merchant AND e.category = c.category AND e.amount = c.amount
                  AND e.txn_id <> c.txn_id
                  AND (c.txn_date - e.txn_date BETWEEN 1 AND 3 OR (c.txn_date = e.txn_date AND e.txn_id < c.txn_id))
)
SELECT txn_id, account_id, merchant, category, txn_date, amount, earlier_txn_id, earlier_date FROM pairs WHERE place = 1
