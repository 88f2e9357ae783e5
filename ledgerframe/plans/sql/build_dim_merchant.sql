WITH dim_merchant AS (
    SELECT CAST(row_number() OVER (ORDER BY merchant, category) AS BIGINT) AS merchant_id,
           merchant AS merchant_name, category
    FROM (SELECT DISTINCT merchant, category FROM raw_transactions
          WHERE merchant IS NOT NULL AND category IS NOT NULL)
)
SELECT merchant_id, merchant_name, category FROM dim_merchant ORDER BY merchant_id
