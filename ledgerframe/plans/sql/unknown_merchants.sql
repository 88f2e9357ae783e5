SELECT t.merchant, t.category, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM raw_transactions t
WHERE t.merchant IS NOT NULL AND t.category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM merchant_catalogue c WHERE c.merchant_name = t.merchant AND c.category = t.category)
GROUP BY t.merchant, t.category ORDER BY 1, 2
