SELECT account_id, count(*) AS copies, count(DISTINCT account_type) AS distinct_types,
       count(DISTINCT (account_name, account_type)) > 1 AS conflicting
FROM raw_accounts GROUP BY account_id HAVING count(*) > 1 ORDER BY account_id
