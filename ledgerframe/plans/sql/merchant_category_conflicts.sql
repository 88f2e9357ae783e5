SELECT merchant, list_sort(list(DISTINCT category)) AS categories, count(*) AS txn_count
FROM raw_transactions WHERE merchant IS NOT NULL AND category IS NOT NULL
GROUP BY merchant HAVING count(DISTINCT category) >= 2 ORDER BY merchant
