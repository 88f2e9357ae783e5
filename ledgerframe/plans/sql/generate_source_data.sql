SELECT 'transactions' AS table_name, CAST(500000 AS BIGINT) AS row_count
UNION ALL SELECT 'accounts', 100
UNION ALL SELECT 'dim_date', 366
UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM (SELECT DISTINCT merchant_name, category FROM merchant_catalogue))
UNION ALL SELECT 'dim_account', 100
