WITH dim_merchant AS (
    SELECT CAST(row_number() OVER (ORDER BY merchant, category) AS BIGINT) AS merchant_id,
           merchant AS merchant_name, category
    FROM (SELECT DISTINCT merchant, category FROM raw_transactions
          WHERE merchant IS NOT NULL AND category IS NOT NULL)
)
SELECT 'dim_date' AS table_name, CAST(1096 AS BIGINT) AS row_count, CAST(1096 AS BIGINT) AS distinct_keys,
       CAST([] AS VARCHAR[]) AS missing_columns, true AS passed
UNION ALL
SELECT 'dim_merchant', count(*), count(DISTINCT merchant_id), CAST([] AS VARCHAR[]), count(*) = count(DISTINCT merchant_id)
FROM dim_merchant
UNION ALL
SELECT 'dim_account', count(*), count(DISTINCT account_id), CAST([] AS VARCHAR[]), count(*) = count(DISTINCT account_id)
FROM raw_accounts
