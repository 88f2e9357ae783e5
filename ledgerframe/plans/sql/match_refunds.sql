WITH records AS (
    SELECT DISTINCT txn_id, account_id, merchant, category, txn_date, amount FROM raw_transactions
), pairs AS (
    SELECT r.*, p.txn_id AS purchase_txn_id, p.txn_date AS purchase_date, p.amount AS purchase_amount,
           row_number() OVER (PARTITION BY r.txn_id, r.account_id, r.merchant, r.category, r.txn_date, r.amount
                              ORDER BY p.txn_date DESC, p.amount, p.txn_id) AS place
    FROM records r
    LEFT JOIN records p ON p.account_id = r.account_id AND p.merchant = r.merchant AND p.category = r.category
                       AND p.amount > 0 AND p.txn_date <= r.txn_date AND p.amount >= -r.amount
    WHERE r.amount < 0
)
SELECT txn_id, account_id, merchant, category, txn_date, amount, purchase_txn_id, purchase_date, purchase_amount
FROM pairs WHERE place = 1
