SELECT CAST(0 AS BIGINT) AS null_accounts, CAST(0 AS BIGINT) AS null_merchants, CAST(0 AS BIGINT) AS null_dates
